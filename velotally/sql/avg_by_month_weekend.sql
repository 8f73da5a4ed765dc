SELECT month, is_weekend, CAST(sum(cnt) AS DOUBLE) / count(*) AS avg_cnt
FROM observation_dimensions GROUP BY month, is_weekend
