SELECT DISTINCT feed_id, file_name, line_no, ts, hour, cnt, temperature AS t1, t2, hum, wind_speed,
  weather_code, is_holiday, is_weekend, season_code
FROM parsed_lines WHERE hour IS NOT NULL AND cnt IS NOT NULL
