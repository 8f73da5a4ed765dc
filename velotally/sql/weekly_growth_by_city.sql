SELECT city, week_start, count(*) AS matched_hours, sum(cnt)::BIGINT AS cnt, sum(before)::BIGINT AS week_before_cnt,
  sum(cnt)::DOUBLE / nullif(sum(before), 0) AS ratio
FROM (
  SELECT f.city, CAST(date_trunc('week', a.ts) AS DATE) AS week_start, a.cnt, b.cnt AS before
  FROM current_rows a
  JOIN current_rows b ON a.feed_id = b.feed_id AND b.ts = a.ts - INTERVAL 7 DAYS
  LEFT JOIN feeds f ON f.feed_id = a.feed_id
  WHERE a.feed_id <> 100
)
GROUP BY city, week_start
