SELECT feed_id, file_name, line_no, ts, hour FROM parsed_lines
