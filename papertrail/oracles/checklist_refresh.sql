SELECT r.conference_id, r.contact_no, p.paper_pos, p.paper_id, r.title, r.doi,
       CASE WHEN s.saved_at IS NULL THEN '' ELSE s.doi_check END AS doi_check,
       CASE WHEN s.saved_at IS NULL THEN '' ELSE s.template_check END AS template_check,
       CASE WHEN s.saved_at IS NULL THEN '' ELSE s.ccs_keyword_check END AS ccs_keyword_check,
       CASE WHEN s.saved_at IS NULL THEN '' ELSE s.email_affiliation_check END AS email_affiliation_check,
       CASE WHEN s.saved_at IS NULL THEN '' ELSE s.ref_check END AS ref_check,
       CASE WHEN s.saved_at IS NULL THEN '' ELSE s.author_header_check END AS author_header_check,
       CASE WHEN s.saved_at IS NULL THEN '' ELSE s.track_title_check END AS track_title_check,
       CASE WHEN len(list_filter([s.doi_check, s.template_check, s.ccs_keyword_check, s.email_affiliation_check, s.ref_check,
                 s.author_header_check, s.track_title_check], lambda c: upper(c) = 'FALSE')) > 0 THEN 'FAIL' ELSE 'OK' END AS overall_check,
       s.reviewer
FROM rights r
JOIN papers_with_ids_rows p ON r.conference_id = p.conference_id AND r.title IS NOT DISTINCT FROM p.paper_title
LEFT JOIN sheet s ON s.conference_id = r.conference_id AND s.title IS NOT DISTINCT FROM r.title AND s.doi IS NOT DISTINCT FROM r.doi
