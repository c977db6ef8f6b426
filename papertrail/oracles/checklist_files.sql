SELECT r.conference_id,
       row_number() OVER (PARTITION BY r.conference_id ORDER BY p.paper_id_int NULLS LAST, p.paper_pos, r.contact_no) AS row_no,
       r.contact_no, p.paper_pos, p.paper_id, p.paper_id_int, r.title, p.paper_type, p.author, p.email, r.doi,
       '' AS doi_check, '' AS template_check, '' AS ccs_keyword_check, '' AS email_affiliation_check,
       '' AS ref_check, '' AS author_header_check, '' AS track_title_check, '' AS overall_check
FROM rights r
JOIN papers_with_ids_rows p ON r.conference_id = p.conference_id AND r.title IS NOT DISTINCT FROM p.paper_title
