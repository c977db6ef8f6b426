SELECT conference_id, paper_id, title, doi, doi_check, template_check, ccs_keyword_check,
       email_affiliation_check, ref_check, author_header_check, track_title_check, reviewer, saved_at
FROM sheet
