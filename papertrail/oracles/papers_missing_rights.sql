SELECT conference_id, tag, paper_pos, paper_title, paper_type FROM papers p
WHERE NOT EXISTS (SELECT 1 FROM rights r WHERE r.conference_id = p.conference_id AND r.title IS NOT DISTINCT FROM p.paper_title)
