SELECT * FROM rights
