SELECT p.conference_id, p.tag, p.paper_pos, p.paper_title, p.authors[1][6] AS lead_email, l.email,
       (SELECT count(*) FROM reconciled r WHERE r.conference_id = p.conference_id AND r.tag = p.tag
          AND r.title = coalesce(p.paper_title, 'N/A') AND r.from_form) AS responses
FROM papers p JOIN full_list_rows l ON l.conference_id = p.conference_id AND l.tag = p.tag AND l.paper_pos = p.paper_pos
WHERE NOT EXISTS (SELECT 1 FROM reconciled r WHERE r.conference_id = p.conference_id AND r.tag = p.tag
                  AND r.title = coalesce(p.paper_title, 'N/A') AND r.r_status = 'registered')
