SELECT * FROM forms
