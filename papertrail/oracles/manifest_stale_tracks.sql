, exports AS (
    SELECT export_id, conference_id, file_path, exported_at,
           regexp_extract(file_path, '^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$', 2) AS tag
    FROM toc_files WHERE regexp_matches(file_path, '^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$')
), newest AS (
    SELECT conference_id, tag, arg_max(export_id, (exported_at, export_id)) AS export_id,
           arg_max(exported_at, (exported_at, export_id)) AS exported_at
    FROM exports GROUP BY ALL
)
SELECT m.conference_id, m.tag, e.export_id AS selected_export_id, e.exported_at AS selected_exported_at,
       n.export_id AS latest_export_id, n.exported_at AS latest_exported_at
FROM manifest m
JOIN exports e ON e.conference_id = m.conference_id AND e.file_path = m.path
JOIN newest n ON n.conference_id = m.conference_id AND n.tag = m.tag
WHERE e.export_id <> n.export_id
