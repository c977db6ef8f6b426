SELECT * FROM rights_clean
