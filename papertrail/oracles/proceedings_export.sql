SELECT conference_id, tag, paper_pos, paper_type, paper_title,
       array_to_string(list_transform(list_zip(names, authors), lambda z: z[1] || ':' || coalesce(z[2][4], '')), ';') AS authors_affiliations,
       authors[1][6] AS lead_email,
       array_to_string(list_transform(authors[2:], lambda a: coalesce(a[6], '')), ';') AS other_emails
FROM paper_lists
