SELECT m.conference_id, m.tag, count(t.conference_id) AS entries
FROM manifest m LEFT JOIN track_status_rows t ON t.conference_id = m.conference_id AND t.tag = m.tag
GROUP BY ALL
UNION ALL
SELECT c.conference_id, 'other', (SELECT count(*) FROM orphan_rows o WHERE o.conference_id = c.conference_id)
FROM (SELECT conference_id FROM manifest UNION SELECT conference_id FROM orphan_rows) c
