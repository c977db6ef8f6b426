, heads AS (
    SELECT conference_id, regexp_extract(file_path, '^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$', 2) AS tag,
           arg_max(export_id, (exported_at, export_id)) AS export_id
    FROM docs WHERE well_formed AND regexp_matches(file_path, '^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$')
    GROUP BY ALL
)
SELECT h.conference_id, h.tag, t.export_id, t.paper_pos, t.paper_type, t.paper_title, t.event_tracking_number, t.authors
FROM heads h JOIN toc_rows t ON t.export_id = h.export_id
