SELECT conference_id, tag, title, username, registrant,
       CAST(len(names) AS INTEGER) AS names,
       CAST(len(list_filter(names, lambda n: list_contains(authors, lower(upper(trim(n)))))) AS INTEGER) AS matched_names,
       len(list_filter(names, lambda n: list_contains(authors, lower(upper(trim(n)))))) > 0 AS matches_author
FROM (
    SELECT *, list_filter(regexp_split_to_array(registrant, ', | and '), lambda n: length(n) > 0) AS names,
           list_transform(string_split(author, ';'), lambda a: lower(upper(trim(a)))) AS authors
    FROM reconciled WHERE r_status = 'registered' AND p_status = 'included'
)
