, ft AS (
    SELECT DISTINCT conference_id, title AS form_title,
           regexp_replace(trim(lower(upper(title)), E' \t\n\r\x0b\x0c'), '[\s\x0b]+', ' ', 'g') AS fk
    FROM orphan_rows WHERE title <> 'N/A'
), pk AS (
    SELECT conference_id, tag, paper_pos, paper_title,
           regexp_replace(trim(lower(upper(paper_title)), E' \t\n\r\x0b\x0c'), '[\s\x0b]+', ' ', 'g') AS k
    FROM papers WHERE paper_title IS NOT NULL
)
SELECT f.conference_id, f.form_title, p.tag, p.paper_pos, p.paper_title, CAST(levenshtein(f.fk, p.k) AS INTEGER) AS distance
FROM ft f JOIN pk p ON p.conference_id = f.conference_id
WHERE levenshtein(f.fk, p.k) <= 3
