, all_lists AS (
    SELECT *, list_transform(authors, lambda a: concat_ws(' ', nullif(a[1], ''), nullif(a[2], ''), nullif(a[3], ''))) AS names
    FROM toc_rows
), fields AS (
    SELECT export_id, paper_pos, [
        paper_type, paper_title,
        array_to_string(list_transform(list_zip(names, authors), lambda z: z[1] || ':' || coalesce(z[2][4], '')), ';'),
        authors[1][6], array_to_string(list_transform(authors[2:], lambda a: coalesce(a[6], '')), ';')] AS f
    FROM all_lists
), contents AS (
    SELECT d.export_id, coalesce(string_agg(
        array_to_string(list_transform(f, lambda v: '"' || replace(coalesce(v, ''), '"', '""') || '"'), ',') || chr(13) || chr(10),
        '' ORDER BY paper_pos), '') AS content
    FROM docs d LEFT JOIN fields USING (export_id) WHERE d.well_formed GROUP BY d.export_id
), first_exports AS (
    SELECT conference_id, regexp_extract(file_path, '^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$', 2) AS tag,
           arg_min(export_id, (exported_at, export_id)) AS export_id
    FROM docs WHERE well_formed AND regexp_matches(file_path, '^toc/c(\d+)/(.+)-toc-v(\d+)\.xml$')
    GROUP BY ALL
), one AS (SELECT conference_id, tag, content FROM first_exports JOIN contents USING (export_id)
), two AS (
    SELECT m.conference_id, m.tag, c.content
    FROM manifest m JOIN docs d ON d.conference_id = m.conference_id AND d.file_path = m.path JOIN contents c USING (export_id)
)
SELECT conference_id, tag,
       CASE WHEN two.content IS NULL THEN 'withdrawn' WHEN one.content IS NULL THEN 'new'
            WHEN one.content = two.content THEN 'unchanged' ELSE 'changed' END AS status,
       CASE WHEN two.content IS NULL THEN NULL WHEN one.content = two.content THEN 1 ELSE 2 END AS release_no,
       two.content AS content
FROM one FULL JOIN two USING (conference_id, tag)
