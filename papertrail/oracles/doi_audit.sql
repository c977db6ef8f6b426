, forms_with_doi AS (
    SELECT contact_no, conference_id, title, doi, coalesce('t' || title, 'n' || contact_no) AS paper,
           trim(regexp_replace(translate(doi, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '(?s)^.*?(10\..*)$', '\1'), chr(9) || chr(10) || chr(13) || ' ') AS key
    FROM rights WHERE trim(doi, chr(9) || chr(10) || chr(13) || ' ') <> ''
), problems AS (
    SELECT a.contact_no, CASE WHEN (a.conference_id, a.paper) = (b.conference_id, b.paper) THEN 'several_dois' ELSE 'shared_doi' END AS problem
    FROM forms_with_doi a JOIN forms_with_doi b ON (a.key = b.key) <> ((a.conference_id = b.conference_id) AND (a.paper = b.paper))
)
SELECT f.contact_no, p.problem, f.conference_id, f.title, f.doi, count(*) AS other_forms
FROM problems p JOIN forms_with_doi f USING (contact_no) GROUP BY ALL
