SELECT hour, CAST(sum(cnt) AS BIGINT) AS total_cnt FROM (
  SELECT hour, cnt FROM parsed_lines WHERE hour IS NOT NULL AND cnt IS NOT NULL
  UNION ALL
  SELECT strftime(ts, '%H'), cnt FROM hour_obs
) GROUP BY hour ORDER BY hour
