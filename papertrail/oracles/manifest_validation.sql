, winners AS (
    SELECT conference_id, tag, arg_max(line_id, line_no) AS winner_id
    FROM manifest_parsed WHERE status = 'candidate' GROUP BY ALL
)
SELECT l.line_id, l.conference_id, l.line_no, l.line,
       CASE WHEN l.status <> 'candidate' THEN l.status
            WHEN l.line_id <> w.winner_id THEN 'superseded'
            WHEN NOT EXISTS (SELECT 1 FROM toc_files t WHERE t.conference_id = l.conference_id AND t.file_path = l.path) THEN 'no_file'
       END AS reason
FROM manifest_parsed l LEFT JOIN winners w ON w.conference_id = l.conference_id AND w.tag = l.tag
WHERE reason IS NOT NULL
