SELECT is_weekend, is_holiday, CAST(sum(cnt) AS DOUBLE) / count(*) AS avg_cnt
FROM hour_obs GROUP BY is_weekend, is_holiday
