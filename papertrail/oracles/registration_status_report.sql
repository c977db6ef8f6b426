SELECT m.conference_id, m.tag,
       (SELECT count(*) FROM papers p WHERE p.conference_id = m.conference_id AND p.tag = m.tag) AS papers,
       (SELECT count(DISTINCT title) FROM track_status_rows t WHERE t.conference_id = m.conference_id AND t.tag = m.tag AND r_status = 'registered') AS registered_titles,
       (SELECT count(DISTINCT title) FROM track_status_rows t WHERE t.conference_id = m.conference_id AND t.tag = m.tag AND r_status = 'not-registered') AS unregistered_titles
FROM manifest m
UNION ALL
SELECT conference_id, 'other', 0, count(*) FILTER (WHERE r_status = 'registered'), count(*) FILTER (WHERE r_status = 'not-registered')
FROM orphan_rows GROUP BY conference_id
