SELECT conference_id, tag, export_id, paper_pos, paper_type, paper_title, event_tracking_number, authors FROM papers
