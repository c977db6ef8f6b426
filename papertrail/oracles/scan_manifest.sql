SELECT conference_id, tag, path, line_no FROM manifest
