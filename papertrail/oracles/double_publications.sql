, worded AS (
    SELECT conference_id, tag, paper_pos, paper_title,
           list_distinct(regexp_extract_all(lower(paper_title), '[\p{L}\p{M}\p{Nd}]+')) AS words,
           list_distinct(list_filter(list_transform(authors, lambda a: lower(regexp_replace(a[6], '^[\s\x0b]+|[\s\x0b]+$', '', 'g'))),
                                     lambda e: e <> '')) AS emails
    FROM papers WHERE paper_title IS NOT NULL
)
SELECT * FROM (
    SELECT a.conference_id AS first_conference_id, a.tag AS first_tag, a.paper_pos AS first_paper_pos, a.paper_title AS first_title,
           b.conference_id AS second_conference_id, b.tag AS second_tag, b.paper_pos AS second_paper_pos, b.paper_title AS second_title,
           len(list_intersect(a.emails, b.emails)) AS shared_authors,
           len(list_intersect(a.words, b.words)) / len(list_distinct(list_concat(a.words, b.words))) AS similarity
    FROM worded a JOIN worded b ON a.conference_id < b.conference_id AND list_has_any(a.emails, b.emails)
    WHERE len(a.words) > 0 AND len(b.words) > 0
) WHERE similarity >= 0.5
