SELECT f.city, dayname(o.ts) AS weekday, CAST(sum(o.cnt) AS DOUBLE) / count(*) AS avg_cnt
FROM hour_obs o LEFT JOIN feeds f ON o.feed_id = f.feed_id
GROUP BY f.city, dayname(o.ts)
