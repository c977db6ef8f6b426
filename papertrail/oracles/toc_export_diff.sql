, ex AS (
    SELECT export_id, conference_id, exported_at, regexp_extract(file_path, '^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$', 2) AS tag
    FROM docs WHERE well_formed AND regexp_matches(file_path, '^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$')
), pairs AS (
    SELECT conference_id, tag, export_id AS to_export_id,
           lag(export_id) OVER (PARTITION BY conference_id, tag ORDER BY exported_at, export_id) AS from_export_id
    FROM ex
), titles AS (SELECT DISTINCT export_id, paper_title FROM toc_rows)
SELECT p.conference_id, p.tag, p.from_export_id, p.to_export_id, t.paper_title, 'added' AS change
FROM pairs p JOIN titles t ON t.export_id = p.to_export_id
WHERE p.from_export_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM titles o WHERE o.export_id = p.from_export_id AND o.paper_title IS NOT DISTINCT FROM t.paper_title)
UNION ALL
SELECT p.conference_id, p.tag, p.from_export_id, p.to_export_id, t.paper_title, 'removed'
FROM pairs p JOIN titles t ON t.export_id = p.from_export_id
WHERE p.from_export_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM titles o WHERE o.export_id = p.to_export_id AND o.paper_title IS NOT DISTINCT FROM t.paper_title)
