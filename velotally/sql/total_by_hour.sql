SELECT hour, CAST(sum(cnt) AS BIGINT) AS total_cnt FROM observation_dimensions GROUP BY hour ORDER BY hour
