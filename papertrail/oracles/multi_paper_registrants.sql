SELECT conference_id, username, count(*) AS titles,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM papers p WHERE p.conference_id = t.conference_id AND p.paper_title = t.title)) AS matched_titles
FROM (SELECT DISTINCT conference_id, username, title FROM forms WHERE title IS NOT NULL) t
GROUP BY ALL HAVING count(*) >= 2
