-- Shared definitions: the raw tables turned into the clean inputs of the reports.
-- XML is read with regular expressions here, independently of the Spark parser.
WITH
manifest_lines AS (
    SELECT line_id, conference_id, line_no, line,
           regexp_replace(line, '^[\s\x0b]+|[\s\x0b]+$', '', 'g') AS stripped
    FROM track_manifests
),
manifest_tokens AS (
    SELECT *, CASE WHEN stripped = '' THEN [] ELSE regexp_split_to_array(stripped, '[\s\x0b]+') END AS tokens
    FROM manifest_lines
),
manifest_parsed AS (
    SELECT line_id, conference_id, line_no, line,
           CASE WHEN len(tokens) = 2 THEN tokens[1] END AS tag,
           CASE WHEN len(tokens) = 2 THEN tokens[2] END AS path,
           CASE WHEN len(tokens) = 0 THEN 'blank'
                WHEN len(tokens) <> 2 THEN 'malformed'
                WHEN tokens[1] IN ('other', 'N/A') THEN 'reserved_tag'
                ELSE 'candidate' END AS status
    FROM manifest_tokens
),
manifest AS (
    SELECT conference_id, tag, arg_max(path, line_no) AS path, CAST(max(line_no) AS INTEGER) AS line_no
    FROM manifest_parsed WHERE status = 'candidate'
    GROUP BY conference_id, tag
),
docs AS (
    SELECT export_id, conference_id, file_path, exported_at,
           regexp_matches(xml, '^\s*(<\?xml[^>]*\?>)?\s*<erights_record[\s/>]')
             AND regexp_matches(xml, '</erights_record>\s*$') AS well_formed,
           regexp_extract_all(xml, '(?s)<paper>(.*?)</paper>', 1) AS paper_blocks
    FROM toc_files
),
doc_papers AS (
    SELECT export_id, conference_id, file_path, unnest(paper_blocks) AS p,
           CAST(generate_subscripts(paper_blocks, 1) AS INTEGER) AS paper_pos
    FROM docs WHERE well_formed
),
toc_papers AS (
    SELECT export_id, conference_id, file_path, paper_pos,
           list_transform(
               [regexp_extract(p, '(?s)<paper_type>(.*?)</paper_type>', 1),
                regexp_extract(p, '(?s)<paper_title>(.*?)</paper_title>', 1),
                regexp_extract(p, '(?s)<event_tracking_number>(.*?)</event_tracking_number>', 1)],
               lambda v: nullif(replace(replace(replace(replace(replace(v, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '')
           ) AS f,
           list_transform(
               regexp_extract_all(
                   coalesce(regexp_extract_all(p, '(?s)<authors(?:>(.*?)</authors>|/>)', 1)[-1], ''),
                   '(?s)<author>(.*?)</author>', 1),
               lambda a: list_transform(
                   ['first_name', 'middle_name', 'last_name', 'affiliation', 'country', 'email_address'],
                   lambda n: nullif(replace(replace(replace(replace(replace(
                       regexp_extract(a, '(?s)<' || n || '>(.*?)</' || n || '>', 1),
                       '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), ''))
           ) AS authors
    FROM doc_papers
),
toc_rows AS (
    SELECT export_id, conference_id, file_path, paper_pos,
           f[1] AS paper_type, f[2] AS paper_title, f[3] AS event_tracking_number, authors
    FROM toc_papers
),
papers AS (
    SELECT m.conference_id, m.tag, t.export_id, t.paper_pos, t.paper_type, t.paper_title,
           t.event_tracking_number, t.authors
    FROM manifest m JOIN toc_rows t ON t.conference_id = m.conference_id AND t.file_path = m.path
),
paper_lists AS (
    SELECT *,
           list_transform(authors, lambda a: concat_ws(' ', nullif(a[1], ''), nullif(a[2], ''), nullif(a[3], ''))) AS names
    FROM papers
),
full_list_rows AS (
    SELECT conference_id, tag, paper_pos, paper_type, paper_title,
           array_to_string(list_transform(names, lambda x: coalesce(x, '')), ';') AS author,
           array_to_string(list_transform(authors, lambda a: coalesce(a[6], '')), ';') AS email,
           array_to_string(list_transform(authors, lambda a: coalesce(a[4], '')), ';') AS affiliation,
           array_to_string(list_sort(list_distinct(list_filter(list_transform(authors, lambda a: a[5]),
               lambda c: c IS NOT NULL AND c <> '' AND c <> 'None'))), ';') AS country
    FROM paper_lists
),
forms AS (
    SELECT conference_id,
           v[1] AS submitted_text,
           CAST(coalesce(try_strptime(v[1], '%d/%m/%y %H:%M'), try_strptime(v[1], '%Y-%m-%d %H:%M:%S')) AS TIMESTAMPTZ) AS submitted_at,
           v[2] AS username, v[3] AS form_paper_id, v[4] AS title, v[5] AS form_type, v[6] AS registrant,
           received_at
    FROM (
        SELECT conference_id, received_at,
               list_transform([submitted_at, username, form_paper_id, title, form_type, registrant],
                   lambda x: CASE WHEN x = '' OR x IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                       '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                       THEN NULL ELSE x END) AS v
        FROM registration_forms
    )
),
rights_clean AS (
    SELECT contact_no, conference_id, exported_at, v[1] AS raw_title,
           nullif(regexp_replace(split_part(split_part(v[1], '\', 1), 'full strip notes', 1),
               '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', ''), '') AS title,
           regexp_replace(split_part(v[2], 'pdf', 1),
               '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') AS rights_type,
           v[3] AS doi
    FROM (
        SELECT contact_no, conference_id, exported_at,
               list_transform([title, rights_granted, doi],
                   lambda x: CASE WHEN x = '' OR x IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                       '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                       THEN NULL ELSE x END) AS v
        FROM rights_records
    )
),
rights AS (
    SELECT contact_no, r.conference_id, r.exported_at, r.raw_title, r.title, r.rights_type, r.doi
    FROM (SELECT contact_no, arg_max(rights_clean, exported_at) AS r FROM rights_clean GROUP BY contact_no)
),
sheet AS (
    SELECT s.* FROM (
        SELECT arg_max(check_sheets, (saved_at, reviewer IS NOT NULL, reviewer, paper_id IS NOT NULL, paper_id)) AS s
        FROM check_sheets GROUP BY conference_id, title, doi
    )
),
reconciled AS (
    SELECT coalesce(p.conference_id, f.conference_id) AS conference_id,
           coalesce(p.paper_type, 'N/A') AS paper_type,
           coalesce(CASE WHEN p.conference_id IS NOT NULL THEN p.paper_title END, f.title, 'N/A') AS title,
           coalesce(p.author, 'N/A') AS author, coalesce(p.email, 'N/A') AS email,
           coalesce(p.affiliation, 'N/A') AS affiliation, coalesce(p.country, 'N/A') AS country,
           coalesce(p.tag, 'N/A') AS tag,
           coalesce(f.username, 'N/A') AS username, coalesce(f.form_paper_id, 'N/A') AS form_paper_id,
           coalesce(f.form_type, 'N/A') AS form_type, coalesce(f.registrant, 'N/A') AS registrant,
           CASE WHEN coalesce(f.registrant, 'N/A') <> 'N/A' THEN 'registered' ELSE 'not-registered' END AS r_status,
           CASE WHEN coalesce(p.tag, 'N/A') <> 'N/A' THEN 'included' ELSE 'excluded' END AS p_status,
           f.conference_id IS NOT NULL AS from_form
    FROM full_list_rows p FULL OUTER JOIN forms f
      ON p.conference_id = f.conference_id AND p.paper_title IS NOT DISTINCT FROM f.title
),
track_status_rows AS (
    SELECT conference_id, paper_type, title, author, email, affiliation, country, tag, r_status, p_status,
           array_to_string(list_sort(list_distinct(list(registrant))), ', ') AS registrants
    FROM reconciled WHERE p_status = 'included'
    GROUP BY ALL
),
orphan_rows AS (
    SELECT conference_id, title, username, form_paper_id, registrant, r_status, p_status
    FROM reconciled WHERE p_status = 'excluded'
),
papers_ids AS (
    SELECT p.conference_id, p.paper_pos,
           CASE WHEN position(c.tracking_prefix IN p.event_tracking_number) > 0
                THEN regexp_replace(split_part(p.event_tracking_number, c.tracking_prefix, 2), '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '')
           END AS paper_id,
           p.paper_type, p.paper_title, l.author, l.email
    FROM papers p
    JOIN full_list_rows l ON l.conference_id = p.conference_id AND l.tag = p.tag AND l.paper_pos = p.paper_pos
    LEFT JOIN conferences c ON c.conference_id = p.conference_id
    WHERE p.tag = 'main'
),
papers_with_ids_rows AS (
    SELECT conference_id, paper_pos, paper_id,
           CASE WHEN regexp_full_match(paper_id, '[+-]?[0-9]+') THEN TRY_CAST(paper_id AS INTEGER) END AS paper_id_int,
           paper_type, paper_title, author, email
    FROM papers_ids
)
