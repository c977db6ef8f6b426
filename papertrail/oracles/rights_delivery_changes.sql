, d AS (
    SELECT DISTINCT contact_no, conference_id, exported_at, raw_title, title, rights_type, doi FROM rights_clean
), w AS (
    SELECT *, lag(exported_at) OVER o AS prev_at, lag(raw_title) OVER o AS p_raw, lag(title) OVER o AS p_title,
           lag(rights_type) OVER o AS p_type, lag(doi) OVER o AS p_doi
    FROM d WINDOW o AS (PARTITION BY contact_no ORDER BY exported_at)
)
SELECT contact_no, conference_id, prev_at AS from_exported_at, exported_at AS to_exported_at, field, old_value, new_value
FROM (
    SELECT *, unnest([
        {'field': 'raw_title', 'old_value': p_raw, 'new_value': raw_title, 'changed': p_raw IS DISTINCT FROM raw_title},
        {'field': 'title', 'old_value': p_title, 'new_value': title, 'changed': p_title IS DISTINCT FROM title},
        {'field': 'rights_type', 'old_value': p_type, 'new_value': rights_type, 'changed': p_type IS DISTINCT FROM rights_type},
        {'field': 'doi', 'old_value': p_doi, 'new_value': doi, 'changed': p_doi IS DISTINCT FROM doi}
    ], recursive := true)
    FROM w WHERE prev_at IS NOT NULL
) WHERE changed
