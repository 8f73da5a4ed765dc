SELECT feed_id, file_name, line_no, temperature, wind_speed FROM parsed_lines
