SELECT feed_id, file_name, line_no,
  f[1] AS f0, f[2] AS f1, f[3] AS f2, f[4] AS f3, f[5] AS f4,
  f[6] AS f5, f[7] AS f6, f[8] AS f7, f[9] AS f8, f[10] AS f9
FROM (
  SELECT *,
    CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM hour_lines WHERE NOT starts_with(line, 'timestamp')
)
