SELECT conference_id, paper_title, count(*) AS papers, list_sort(list_distinct(list(tag))) AS tags
FROM papers GROUP BY conference_id, paper_title HAVING count(*) >= 2
