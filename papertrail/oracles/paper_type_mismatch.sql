SELECT p.conference_id, p.tag, p.paper_pos, r.contact_no, p.paper_title, p.paper_type, r.rights_type
FROM papers p JOIN rights r ON r.conference_id = p.conference_id AND r.title = p.paper_title
WHERE p.paper_type IS NOT NULL AND r.rights_type IS NOT NULL AND p.paper_type <> r.rights_type
