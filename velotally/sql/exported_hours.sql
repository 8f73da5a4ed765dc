-- The line of the latest export per feed and hour.
SELECT * EXCLUDE (line_no) FROM dated_lines
QUALIFY row_number() OVER (PARTITION BY feed_id, ts ORDER BY exported_at DESC NULLS LAST, file_name DESC, line_no DESC) = 1
