, fields AS (
    SELECT conference_id, tag, paper_pos, [
        paper_type, paper_title,
        array_to_string(list_transform(list_zip(names, authors), lambda z: z[1] || ':' || coalesce(z[2][4], '')), ';'),
        authors[1][6], array_to_string(list_transform(authors[2:], lambda a: coalesce(a[6], '')), ';')] AS f
    FROM paper_lists
), records AS (
    SELECT conference_id, tag, paper_pos,
           array_to_string(list_transform(f, lambda v: '"' || replace(coalesce(v, ''), '"', '""') || '"'), ',') || chr(13) || chr(10) AS record
    FROM fields
)
SELECT m.conference_id, m.tag, coalesce(string_agg(r.record, '' ORDER BY r.paper_pos), '') AS content
FROM manifest m
JOIN docs d ON d.conference_id = m.conference_id AND d.file_path = m.path AND d.well_formed
LEFT JOIN records r ON r.conference_id = m.conference_id AND r.tag = m.tag
GROUP BY m.conference_id, m.tag
