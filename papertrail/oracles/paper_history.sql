, ex AS (
    SELECT *, row_number() OVER w AS place, lead(exported_at) OVER w AS next_at
    FROM (SELECT export_id, conference_id, exported_at, regexp_extract(file_path, '^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$', 2) AS tag
          FROM docs WHERE well_formed AND regexp_matches(file_path, '^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$'))
    WINDOW w AS (PARTITION BY conference_id, tag ORDER BY exported_at, export_id)
), held AS (
    SELECT e.conference_id, e.tag, t.event_tracking_number AS number, e.place, e.exported_at, e.next_at, t.paper_type, t.paper_title,
           t.authors, (t.paper_type, t.paper_title, t.authors)::VARCHAR AS content
    FROM ex e JOIN toc_rows t USING (export_id) WHERE t.event_tracking_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY export_id, t.event_tracking_number ORDER BY t.paper_pos) = 1
), marked AS (
    SELECT *, CASE WHEN lag(place) OVER w = place - 1 AND lag(content) OVER w = content
              THEN 0 ELSE 1 END AS is_new
    FROM held WINDOW w AS (PARTITION BY conference_id, tag, number ORDER BY place)
), versions AS (
    SELECT *, sum(is_new) OVER (PARTITION BY conference_id, tag, number ORDER BY place) AS version FROM marked
)
SELECT conference_id, tag, number AS event_tracking_number, CAST(version AS INTEGER) AS version, min(exported_at) AS valid_from,
       nullif(max_by(coalesce(next_at, TIMESTAMP '9999-01-01'), place), TIMESTAMP '9999-01-01') AS valid_to,
       arg_min(held.paper_type, place) AS paper_type, arg_min(held.paper_title, place) AS paper_title, arg_min(held.authors, place) AS authors
FROM versions held GROUP BY conference_id, tag, number, version
