SELECT is_weekend, CAST(sum(cnt) AS BIGINT) AS total_cnt FROM hour_obs GROUP BY is_weekend
