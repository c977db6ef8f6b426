SELECT conference_id, tag, paper_pos, CAST(author_pos AS INTEGER) AS author_pos,
       concat_ws(' ', nullif(a[1], ''), nullif(a[2], ''), nullif(a[3], '')) AS full_name,
       a[4] AS affiliation, a[5] AS country, a[6] AS email_address,
       lower(regexp_replace(a[6], '^[\s\x0b]+|[\s\x0b]+$', '', 'g')) AS email_lc
FROM (SELECT conference_id, tag, paper_pos, unnest(authors) AS a, generate_subscripts(authors, 1) AS author_pos FROM papers)
