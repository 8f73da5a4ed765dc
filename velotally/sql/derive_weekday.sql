SELECT feed_id, file_name, line_no, ts, weekday FROM parsed_lines
