SELECT weekday, is_holiday, CAST(sum(cnt) AS DOUBLE) / count(*) AS avg_cnt
FROM observation_dimensions GROUP BY weekday, is_holiday
