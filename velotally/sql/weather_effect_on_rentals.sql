-- Every row is compared with the mean of its like hours, where these show several bands.
SELECT weather, band, count(*) AS row_count, sum(cnt)::BIGINT AS cnt, sum(like_mean) AS expected_cnt, sum(cnt)::DOUBLE / nullif(sum(like_mean), 0) AS ratio
FROM (
  SELECT weather, band, cnt, avg(cnt) OVER alike AS like_mean, min(band) OVER alike <> max(band) OVER alike AS comparable
  FROM (
    SELECT *, 'temperature' AS weather, CASE WHEN t1 < 10 THEN 'cold' WHEN t1 <= 20 THEN 'normal' WHEN t1 IS NOT NULL THEN 'warm' END AS band FROM current_rows
    UNION ALL
    SELECT *, 'wind', CASE WHEN wind_speed <= 12 THEN 'no_wind' WHEN wind_speed <= 18 THEN 'windy' WHEN wind_speed IS NOT NULL THEN 'very_windy' END FROM current_rows
  )
  WHERE feed_id <> 100 AND band IS NOT NULL
  WINDOW alike AS (PARTITION BY weather, feed_id, date_trunc('month', ts), hour(ts), is_weekend, is_holiday)
)
WHERE comparable
GROUP BY weather, band
