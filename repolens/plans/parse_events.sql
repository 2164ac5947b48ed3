SELECT archive_file, line_no, seq, type, reason IS NULL AS ok, reason FROM checked
