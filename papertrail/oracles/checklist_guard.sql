SELECT coalesce(a.conference_id, b.conference_id) AS conference_id, coalesce(a.n, 0) AS rights_rows, coalesce(b.n, 0) AS paper_rows
FROM (SELECT conference_id, count(*) AS n FROM rights GROUP BY 1) a
FULL JOIN (SELECT conference_id, count(*) AS n FROM papers_with_ids_rows GROUP BY 1) b ON a.conference_id = b.conference_id
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
