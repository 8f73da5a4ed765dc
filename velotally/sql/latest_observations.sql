SELECT feed_id, ts, cnt, t1, t2, hum, wind_speed, weather_code, is_holiday, is_weekend, season, loaded_at
FROM hour_obs
QUALIFY row_number() OVER (PARTITION BY feed_id, ts ORDER BY loaded_at DESC) = 1
