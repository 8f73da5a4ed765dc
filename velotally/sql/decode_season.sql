SELECT feed_id, file_name, line_no, season_text, season FROM banded_lines
