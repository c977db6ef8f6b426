SELECT conference_id, a[4] AS affiliation, count(DISTINCT (tag, paper_pos)) AS papers,
       count(DISTINCT lower(regexp_replace(a[6], '^[\s\x0b]+|[\s\x0b]+$', '', 'g'))) AS authors
FROM (SELECT conference_id, tag, paper_pos, unnest(authors) AS a FROM papers)
WHERE a[4] IS NOT NULL
GROUP BY ALL
