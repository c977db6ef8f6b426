, ft AS (
    SELECT DISTINCT conference_id, title AS form_title FROM orphan_rows WHERE title <> 'N/A'
)
SELECT f.conference_id, f.form_title, p.tag, p.paper_pos, p.paper_title
FROM ft f JOIN papers p ON p.conference_id = f.conference_id AND p.paper_title IS NOT NULL
 AND regexp_replace(trim(lower(upper(f.form_title)), E' \t\n\r\x0b\x0c'), '[\s\x0b]+', ' ', 'g')
   = regexp_replace(trim(lower(upper(p.paper_title)), E' \t\n\r\x0b\x0c'), '[\s\x0b]+', ' ', 'g')
