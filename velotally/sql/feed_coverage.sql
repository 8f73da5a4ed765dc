SELECT feed_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS n_hours,
       date_diff('hour', min(ts), max(ts)) + 1 - count(DISTINCT ts) AS missing_hours,
       count(*) AS n_rows
FROM hour_obs
GROUP BY feed_id
