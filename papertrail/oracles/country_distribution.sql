SELECT conference_id, a[5] AS country, count(DISTINCT (tag, paper_pos)) AS papers, count(*) AS authors
FROM (SELECT conference_id, tag, paper_pos, unnest(authors) AS a FROM papers)
WHERE a[5] IS NOT NULL AND a[5] <> '' AND a[5] <> 'None'
GROUP BY ALL
