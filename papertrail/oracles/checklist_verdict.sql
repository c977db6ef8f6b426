SELECT conference_id, paper_id, title, doi, false_checks,
       CASE WHEN false_checks > 0 THEN 'FAIL' ELSE 'OK' END AS verdict,
       CASE WHEN false_checks > 0 THEN 'alert' ELSE 'ok' END AS verdict_class
FROM (SELECT *, CAST(len(list_filter([doi_check, template_check, ccs_keyword_check, email_affiliation_check, ref_check,
                 author_header_check, track_title_check], lambda c: upper(c) = 'FALSE')) AS INTEGER) AS false_checks FROM sheet)
