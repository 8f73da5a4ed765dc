-- For every reading, the current counts are chosen anew from what was known by then.
SELECT as_of, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS feed_hours, sum(cnt)::BIGINT AS total_cnt
FROM (
  SELECT r.as_of, k.feed_id, k.ts, k.cnt
  FROM (
    SELECT unnest(generate_series(date_trunc('month', min(known) - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH,
                                  date_trunc('month', max(known) - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of
    FROM (SELECT exported_at AS known FROM exports UNION ALL SELECT loaded_at FROM hour_obs)
  ) r
  JOIN (
    SELECT feed_id, ts, cnt, exported_at AS known, 0 AS observed, file_name, line_no FROM dated_lines
    UNION ALL
    SELECT feed_id, ts, cnt, loaded_at, 1, NULL, NULL FROM hour_obs
  ) k ON k.known <= r.as_of
  WHERE k.feed_id <> 100
  QUALIFY row_number() OVER (PARTITION BY r.as_of, k.feed_id, k.ts ORDER BY observed DESC, known DESC, file_name DESC, line_no DESC) = 1
)
GROUP BY as_of, month
