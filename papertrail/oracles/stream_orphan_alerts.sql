SELECT DISTINCT conference_id, submitted_text, username, form_paper_id, title, form_type, registrant, received_at
FROM forms f
WHERE NOT EXISTS (SELECT 1 FROM papers p WHERE p.conference_id = f.conference_id AND p.paper_title = f.title)
