SELECT archive_file, line_no, seq, event_id, type, created_at FROM checked
