SELECT export_id, conference_id, paper_pos, paper_type, paper_title, event_tracking_number, authors FROM toc_rows
