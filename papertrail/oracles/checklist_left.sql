SELECT coalesce(r.conference_id, p.conference_id) AS conference_id, r.contact_no, p.paper_pos, p.paper_id, p.paper_id_int,
       CASE WHEN r.contact_no IS NOT NULL THEN r.title ELSE p.paper_title END AS title,
       p.paper_type, p.author, p.email, r.doi,
       '' AS doi_check, '' AS template_check, '' AS ccs_keyword_check, '' AS email_affiliation_check,
       '' AS ref_check, '' AS author_header_check, '' AS track_title_check, '' AS overall_check
FROM rights r LEFT JOIN papers_with_ids_rows p
  ON r.conference_id = p.conference_id AND r.title IS NOT DISTINCT FROM p.paper_title
