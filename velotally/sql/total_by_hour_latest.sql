SELECT strftime(ts, '%H') AS hour, CAST(sum(cnt) AS BIGINT) AS total_cnt
FROM (
  SELECT ts, cnt FROM hour_obs
  QUALIFY row_number() OVER (PARTITION BY feed_id, ts ORDER BY loaded_at DESC) = 1
)
GROUP BY 1 ORDER BY 1
