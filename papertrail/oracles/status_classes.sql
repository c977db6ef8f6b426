SELECT conference_id, paper_type, title, author, email, affiliation, country, tag, r_status, p_status,
       CASE WHEN r_status = 'not-registered' THEN 'alert' ELSE 'ok' END AS r_class,
       CASE WHEN p_status = 'excluded' THEN 'alert' ELSE 'ok' END AS p_class
FROM track_status_rows
