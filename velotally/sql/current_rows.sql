-- One row per feed and hour over both deliveries; typed observations come first.
SELECT feed_id, ts, cnt, t1, t2, hum, wind_speed, weather_code, is_holiday, is_weekend, season
FROM (
  SELECT 1 AS delivery, loaded_at, feed_id, ts, cnt, t1, t2, hum, wind_speed, weather_code, is_holiday, is_weekend, season FROM hour_obs
  UNION ALL
  SELECT 2, NULL, feed_id, ts, cnt, t1, t2, hum, wind_speed, weather_code, is_holiday, is_weekend, season FROM exported_hours
)
QUALIFY row_number() OVER (PARTITION BY feed_id, ts ORDER BY delivery, loaded_at DESC) = 1
