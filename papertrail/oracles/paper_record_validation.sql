SELECT conference_id, tag, paper_pos, paper_title, rule FROM (
    SELECT p.conference_id, p.tag, p.paper_pos, p.paper_title,
           unnest(list_filter([
               CASE WHEN p.paper_title IS NULL THEN 'no_title' END,
               CASE WHEN p.paper_type IS NULL THEN 'no_type' END,
               CASE WHEN len(p.authors) = 0 THEN 'no_authors' END,
               CASE WHEN len(list_filter(p.authors, lambda a: a[1] IS NULL OR a[3] IS NULL)) > 0 THEN 'incomplete_name' END,
               CASE WHEN len(list_filter(p.authors, lambda a: a[6] IS NULL)) > 0 THEN 'no_email' END,
               CASE WHEN p.tag = 'main' AND i.paper_id_int IS NULL THEN 'bad_id' END
           ], lambda x: x IS NOT NULL)) AS rule
    FROM papers p LEFT JOIN papers_with_ids_rows i
      ON p.tag = 'main' AND i.conference_id = p.conference_id AND i.paper_pos = p.paper_pos
)
