, passing AS (
    SELECT conference_id FROM (
        SELECT coalesce(a.conference_id, b.conference_id) AS conference_id, coalesce(a.n, 0) AS nr, coalesce(b.n, 0) AS np
        FROM (SELECT conference_id, count(*) AS n FROM rights GROUP BY 1) a
        FULL JOIN (SELECT conference_id, count(*) AS n FROM papers_with_ids_rows GROUP BY 1) b ON a.conference_id = b.conference_id
    ) WHERE nr = np
)
SELECT coalesce(r.conference_id, p.conference_id) AS conference_id, r.contact_no, p.paper_pos, p.paper_id, p.paper_id_int,
       CASE WHEN r.contact_no IS NOT NULL THEN r.title ELSE p.paper_title END AS title,
       p.paper_type, p.author, p.email, r.doi,
       '' AS doi_check, '' AS template_check, '' AS ccs_keyword_check, '' AS email_affiliation_check,
       '' AS ref_check, '' AS author_header_check, '' AS track_title_check, '' AS overall_check
FROM (SELECT * FROM rights WHERE conference_id IN (SELECT conference_id FROM passing)) r
FULL JOIN (SELECT * FROM papers_with_ids_rows WHERE conference_id IN (SELECT conference_id FROM passing)) p
  ON r.conference_id = p.conference_id AND r.title IS NOT DISTINCT FROM p.paper_title
