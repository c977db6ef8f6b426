, moments AS (
    SELECT conference_id, CAST(w AS INTEGER) AS weeks_before, CAST(starts_on AS TIMESTAMP) AT TIME ZONE 'UTC' - to_days(CAST(7 * w AS INTEGER)) AS moment
    FROM conferences, range(13) t(w)
), heads AS (
    SELECT conference_id, weeks_before, moment, arg_max(export_id, (exported_at, export_id)) AS export_id
    FROM moments JOIN docs USING (conference_id)
    WHERE well_formed AND exported_at < moment AND regexp_matches(file_path, '^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$')
    GROUP BY conference_id, weeks_before, moment, regexp_extract(file_path, '^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$', 2)
), then_rights AS (
    SELECT weeks_before, m.conference_id AS of_conference, arg_max(r, r.exported_at) AS r
    FROM moments m JOIN rights_clean r ON r.exported_at < m.moment GROUP BY weeks_before, m.conference_id, r.contact_no
), dois AS (
    SELECT DISTINCT of_conference AS conference_id, weeks_before, r.title AS title FROM then_rights
    WHERE r.conference_id = of_conference AND r.doi IS NOT NULL
), named AS (
    SELECT DISTINCT m.conference_id, weeks_before, f.title
    FROM moments m JOIN forms f ON f.conference_id = m.conference_id AND f.received_at < m.moment WHERE f.registrant IS NOT NULL
), marked AS (
    SELECT h.conference_id, h.weeks_before, d.conference_id IS NOT NULL AS has_doi, n.conference_id IS NOT NULL AS has_name
    FROM heads h JOIN toc_rows t ON t.export_id = h.export_id
    LEFT JOIN dois d ON d.conference_id = h.conference_id AND d.weeks_before = h.weeks_before AND d.title IS NOT DISTINCT FROM t.paper_title
    LEFT JOIN named n ON n.conference_id = h.conference_id AND n.weeks_before = h.weeks_before AND n.title IS NOT DISTINCT FROM t.paper_title
)
SELECT m.conference_id, m.weeks_before, count(k.conference_id) AS papers, count(*) FILTER (has_doi) AS with_doi,
       count(*) FILTER (has_name) AS registered, count(*) FILTER (has_doi AND has_name) AS complete
FROM moments m LEFT JOIN marked k USING (conference_id, weeks_before) GROUP BY ALL
