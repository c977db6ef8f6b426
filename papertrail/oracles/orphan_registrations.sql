SELECT * FROM orphan_rows
