SELECT hour, CAST(sum(cnt) AS BIGINT) AS total_cnt
FROM parsed_lines WHERE hour IS NOT NULL AND cnt IS NOT NULL
GROUP BY hour ORDER BY hour
