SELECT DISTINCT feed_id, file_name, line_no, line FROM hour_lines
