-- One row per reading of a current hour; feeds without a city are a place of their own.
SELECT c.feed_id, c.ts, c.cnt, coalesce('city ' || f.city, 'feed ' || c.feed_id) AS place,
  unnest(['t1', 't2', 'hum', 'wind_speed', 'weather_code']) AS reading,
  unnest([CASE WHEN NOT isnan(t1) THEN t1 END, CASE WHEN NOT isnan(t2) THEN t2 END, CASE WHEN NOT isnan(hum) THEN hum END,
          CASE WHEN NOT isnan(wind_speed) THEN wind_speed END, CASE WHEN NOT isnan(weather_code) THEN weather_code END]) AS value
FROM current_rows c LEFT JOIN feeds f ON f.feed_id = c.feed_id
