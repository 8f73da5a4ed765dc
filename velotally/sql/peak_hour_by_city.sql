SELECT city, hour, total_cnt FROM (
  SELECT city, hour, total_cnt,
         row_number() OVER (PARTITION BY city ORDER BY total_cnt DESC, hour) AS rank
  FROM (
    SELECT f.city, strftime(o.ts, '%H') AS hour, CAST(sum(o.cnt) AS BIGINT) AS total_cnt
    FROM hour_obs o LEFT JOIN feeds f ON o.feed_id = f.feed_id
    GROUP BY f.city, strftime(o.ts, '%H')
  )
) WHERE rank = 1
