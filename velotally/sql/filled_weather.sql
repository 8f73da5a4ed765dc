-- Every missing reading looks up its place's last one up to that hour.
SELECT feed_id, ts, any_value(cnt) AS cnt, max(v) FILTER (reading = 't1') AS t1, max(v) FILTER (reading = 't2') AS t2,
  max(v) FILTER (reading = 'hum') AS hum, max(v) FILTER (reading = 'wind_speed') AS wind_speed, max(v) FILTER (reading = 'weather_code') AS weather_code
FROM (
  SELECT p.feed_id, p.ts, p.cnt, p.reading, coalesce(p.value, k.value) AS v
  FROM placed_readings p
  ASOF LEFT JOIN (
    SELECT place, ts, reading, arg_min(value, feed_id) AS value FROM placed_readings WHERE value IS NOT NULL GROUP BY place, ts, reading
  ) k ON k.place = p.place AND k.reading = p.reading AND k.ts <= p.ts
)
GROUP BY feed_id, ts
