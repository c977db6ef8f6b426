SELECT contact_no, conference_id, raw_title, title, doi FROM rights r
WHERE NOT EXISTS (SELECT 1 FROM papers p WHERE r.conference_id = p.conference_id AND r.title IS NOT DISTINCT FROM p.paper_title)
