SELECT * FROM papers_with_ids_rows
