SELECT feed_id, file_name, line_no, cnt_text, cnt FROM parsed_lines
