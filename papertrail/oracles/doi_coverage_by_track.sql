SELECT conference_id, tag, count(*) AS papers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rights r WHERE r.conference_id = p.conference_id AND r.title IS NOT DISTINCT FROM p.paper_title)) AS with_rights,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rights r WHERE r.conference_id = p.conference_id AND r.title IS NOT DISTINCT FROM p.paper_title AND r.doi IS NOT NULL)) AS with_doi
FROM papers p GROUP BY ALL
