SELECT feed_id, file_name, line_no, line FROM hour_lines WHERE NOT starts_with(line, 'timestamp')
