SELECT feed_id, regexp_replace(ts, '^(\S+) (\d:)', '\1 0\2') AS ts, count(*) AS n_lines, min(cnt) AS min_cnt, max(cnt) AS max_cnt
FROM parsed_lines WHERE hour IS NOT NULL AND cnt IS NOT NULL
GROUP BY 1, 2
HAVING min(cnt) <> max(cnt)
