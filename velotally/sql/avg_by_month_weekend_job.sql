SELECT month, is_weekend, CAST(sum(cnt) AS DOUBLE) / count(*) AS avg_cnt
FROM parsed_lines WHERE month IS NOT NULL AND cnt IS NOT NULL AND is_weekend IS NOT NULL
GROUP BY month, is_weekend
