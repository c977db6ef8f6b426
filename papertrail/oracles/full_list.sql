SELECT * FROM full_list_rows
