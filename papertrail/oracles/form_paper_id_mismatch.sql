SELECT f.conference_id, p.paper_pos, p.paper_id_int, f.form_paper_id, f.username, f.title
FROM forms f JOIN papers_with_ids_rows p ON p.conference_id = f.conference_id AND p.paper_title = f.title
WHERE p.paper_id_int IS NOT NULL
  AND coalesce(
        CASE WHEN regexp_full_match(regexp_replace(trim(f.form_paper_id), '^#', ''), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(trim(f.form_paper_id), '^#', '') AS INTEGER) END <> p.paper_id_int,
        true)
