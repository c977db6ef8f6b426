SELECT conference_id, reviewer, count(*) AS sheet_rows,
       count(*) FILTER (WHERE len(list_filter(c, lambda x: upper(x) = 'FALSE')) > 0) AS failing,
       count(*) FILTER (WHERE len(list_filter(c, lambda x: x IS NOT NULL AND x <> '')) = 0) AS unreviewed
FROM (SELECT conference_id, reviewer, [doi_check, template_check, ccs_keyword_check, email_affiliation_check, ref_check,
             author_header_check, track_title_check] AS c FROM sheet)
GROUP BY ALL
