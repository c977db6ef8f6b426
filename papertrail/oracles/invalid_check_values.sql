SELECT conference_id, title, doi, check_name, value
FROM (UNPIVOT (SELECT conference_id, title, doi, doi_check, template_check, ccs_keyword_check, email_affiliation_check,
               ref_check, author_header_check, track_title_check FROM sheet)
      ON doi_check, template_check, ccs_keyword_check, email_affiliation_check, ref_check, author_header_check, track_title_check
      INTO NAME check_name VALUE value)
WHERE value NOT IN ('FALSE', 'OK', '')
