SELECT contact_no, conference_id, exported_at, reason, copies FROM (
    SELECT contact_no, conference_id, exported_at, copies,
           unnest(list_filter([
               CASE WHEN copies > 1 THEN 'repeated' END,
               CASE WHEN exported_at < latest THEN 'superseded' END,
               CASE WHEN no_title THEN 'no_title' END,
               CASE WHEN no_doi THEN 'no_doi' END
           ], lambda x: x IS NOT NULL)) AS reason
    FROM (
        SELECT contact_no, any_value(conference_id) AS conference_id, exported_at, count(*) AS copies,
               bool_or(title IS NULL) AS no_title, bool_or(doi IS NULL) AS no_doi,
               max(max(exported_at)) OVER (PARTITION BY contact_no) AS latest
        FROM rights_clean GROUP BY contact_no, exported_at
    )
)
