SELECT conference_id, tag, paper_type, count(*) AS papers
FROM papers WHERE paper_type IS NOT NULL GROUP BY ALL
