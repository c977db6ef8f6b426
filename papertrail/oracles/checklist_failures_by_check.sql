SELECT f.conference_id, check_name, count(*) AS failures,
       (SELECT count(*) FROM sheet s WHERE s.conference_id = f.conference_id) AS sheet_rows
FROM (UNPIVOT (SELECT conference_id, doi_check, template_check, ccs_keyword_check, email_affiliation_check,
               ref_check, author_header_check, track_title_check FROM sheet)
      ON doi_check, template_check, ccs_keyword_check, email_affiliation_check, ref_check, author_header_check, track_title_check
      INTO NAME check_name VALUE value) f
WHERE upper(value) = 'FALSE'
GROUP BY f.conference_id, check_name
