SELECT feed_id, file_name, line_no, ts, file_month, substr(ts, 1, 7) AS line_month
FROM (
  SELECT feed_id, file_name, line_no, split_part(line, ',', 1) AS ts,
         regexp_extract(file_name, '/([0-9]{4}-[0-9]{2})\.csv$', 1) AS file_month
  FROM hour_lines WHERE NOT starts_with(line, 'timestamp')
)
WHERE file_month <> '' AND regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-') AND substr(ts, 1, 7) < file_month
