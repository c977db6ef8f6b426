, status_report AS (
    SELECT m.conference_id, m.tag,
           (SELECT count(DISTINCT title) FROM track_status_rows t WHERE t.conference_id = m.conference_id AND t.tag = m.tag AND r_status = 'registered') AS registered_titles,
           (SELECT count(DISTINCT title) FROM track_status_rows t WHERE t.conference_id = m.conference_id AND t.tag = m.tag AND r_status = 'not-registered') AS unregistered_titles
    FROM manifest m
), winners AS (
    SELECT conference_id, tag, arg_max(line_id, line_no) AS winner_id FROM manifest_parsed WHERE status = 'candidate' GROUP BY ALL
), bad_lines AS (
    SELECT l.conference_id FROM manifest_parsed l LEFT JOIN winners w ON w.conference_id = l.conference_id AND w.tag = l.tag
    WHERE l.status <> 'candidate' OR l.line_id <> w.winner_id
       OR NOT EXISTS (SELECT 1 FROM toc_files t WHERE t.conference_id = l.conference_id AND t.file_path = l.path)
)
SELECT c.conference_id, c.acronym,
       (SELECT count(*) FROM manifest m WHERE m.conference_id = c.conference_id) AS tracks,
       (SELECT count(*) FROM papers p WHERE p.conference_id = c.conference_id) AS papers,
       coalesce((SELECT sum(registered_titles) FROM status_report s WHERE s.conference_id = c.conference_id), 0) AS registered_titles,
       coalesce((SELECT sum(unregistered_titles) FROM status_report s WHERE s.conference_id = c.conference_id), 0) AS unregistered_titles,
       (SELECT count(*) FROM orphan_rows o WHERE o.conference_id = c.conference_id) AS orphan_responses,
       (SELECT count(*) FROM papers p WHERE p.conference_id = c.conference_id AND NOT EXISTS (
            SELECT 1 FROM rights r WHERE r.conference_id = p.conference_id AND r.title IS NOT DISTINCT FROM p.paper_title)) AS papers_without_rights,
       (SELECT count(*) FROM sheet s WHERE s.conference_id = c.conference_id AND len(list_filter(
            [doi_check, template_check, ccs_keyword_check, email_affiliation_check, ref_check, author_header_check, track_title_check],
            lambda x: upper(x) = 'FALSE')) > 0) AS failing_checks,
       (SELECT count(*) FROM bad_lines b WHERE b.conference_id = c.conference_id) AS bad_manifest_lines,
       (SELECT count(*) FROM docs d WHERE d.conference_id = c.conference_id AND NOT d.well_formed) AS malformed_exports
FROM conferences c
