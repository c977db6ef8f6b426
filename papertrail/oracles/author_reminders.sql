, readiness AS (
    SELECT conference_id, tag, paper_pos, paper_title, blockers, len(blockers) = 0 AS ready
    FROM (
        SELECT p.conference_id, p.tag, p.paper_pos, p.paper_title, list_filter([
            CASE WHEN p.tag = 'main' AND EXISTS (
                SELECT 1 FROM sheet s WHERE s.conference_id = p.conference_id AND s.title IS NOT DISTINCT FROM p.paper_title
                  AND 'FALSE' IN (upper(s.doi_check), upper(s.template_check), upper(s.ccs_keyword_check), upper(s.email_affiliation_check),
                                  upper(s.ref_check), upper(s.author_header_check), upper(s.track_title_check))) THEN 'failed_check' END,
            CASE WHEN EXISTS (SELECT 1 FROM rights r WHERE r.conference_id = p.conference_id AND r.title IS NOT DISTINCT FROM p.paper_title)
                  AND NOT EXISTS (SELECT 1 FROM rights r WHERE r.conference_id = p.conference_id
                                  AND r.title IS NOT DISTINCT FROM p.paper_title AND r.doi IS NOT NULL) THEN 'no_doi' END,
            CASE WHEN NOT EXISTS (SELECT 1 FROM rights r WHERE r.conference_id = p.conference_id
                                  AND r.title IS NOT DISTINCT FROM p.paper_title) THEN 'no_rights' END,
            CASE WHEN NOT EXISTS (SELECT 1 FROM reconciled r WHERE r.conference_id = p.conference_id AND r.tag = p.tag
                                  AND r.title = coalesce(p.paper_title, 'N/A') AND r.r_status = 'registered') THEN 'not_registered' END
        ], lambda b: b IS NOT NULL) AS blockers
        FROM papers p
    )
), addressed AS (
    SELECT DISTINCT conference_id, tag, paper_pos, lower(regexp_replace(a[6], '^[\s\x0b]+|[\s\x0b]+$', '', 'g')) AS email_lc
    FROM (SELECT conference_id, tag, paper_pos, unnest(authors) AS a FROM papers)
)
SELECT conference_id, email_lc, list(row(tag, paper_pos, paper_title, tasks) ORDER BY tag, paper_pos) AS papers
FROM (SELECT *, list_sort(list_filter(blockers, lambda b: b <> 'no_doi')) AS tasks FROM readiness) JOIN addressed USING (conference_id, tag, paper_pos)
WHERE len(tasks) > 0 AND email_lc <> '' GROUP BY ALL
