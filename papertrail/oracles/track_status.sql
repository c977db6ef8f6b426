SELECT * FROM track_status_rows
