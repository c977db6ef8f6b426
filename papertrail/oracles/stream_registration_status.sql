SELECT m.conference_id, m.tag,
       (SELECT count(*) FROM papers p WHERE p.conference_id = m.conference_id AND p.tag = m.tag) AS papers,
       (SELECT count(*) FROM papers p WHERE p.conference_id = m.conference_id AND p.tag = m.tag
          AND EXISTS (SELECT 1 FROM forms f WHERE f.conference_id = p.conference_id AND f.title = p.paper_title AND f.registrant IS NOT NULL)) AS registered_papers,
       (SELECT count(*) FROM forms f WHERE f.conference_id = m.conference_id
          AND EXISTS (SELECT 1 FROM papers p WHERE p.conference_id = m.conference_id AND p.tag = m.tag AND f.title = p.paper_title)) AS responses
FROM manifest m
