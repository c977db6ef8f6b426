, a AS (
    SELECT DISTINCT r.conference_id, r.title, r.doi
    FROM rights r JOIN papers_with_ids_rows p ON r.conference_id = p.conference_id AND r.title IS NOT DISTINCT FROM p.paper_title
), b AS (SELECT DISTINCT conference_id, title, doi FROM sheet)
SELECT conference_id, title, doi, 'not_in_sheet' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT conference_id, title, doi, 'not_in_checklist' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
