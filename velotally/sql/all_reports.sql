SELECT 'total_by_hour' AS report, hour AS key1, CAST(NULL AS VARCHAR) AS key2,
       CAST(sum(cnt) AS BIGINT) AS total_cnt, CAST(NULL AS DOUBLE) AS avg_cnt
FROM observation_dimensions GROUP BY hour
UNION ALL
SELECT 'avg_by_hour_temperature', hour, temperature_band, NULL, CAST(sum(cnt) AS DOUBLE) / count(*)
FROM observation_dimensions GROUP BY hour, temperature_band
UNION ALL
SELECT 'avg_by_hour_wind', hour, wind_band, NULL, CAST(sum(cnt) AS DOUBLE) / count(*)
FROM observation_dimensions GROUP BY hour, wind_band
UNION ALL
SELECT 'avg_by_weekday_holiday', weekday, CAST(is_holiday AS VARCHAR), NULL, CAST(sum(cnt) AS DOUBLE) / count(*)
FROM observation_dimensions GROUP BY weekday, is_holiday
UNION ALL
SELECT 'avg_by_weekday_season', weekday, season_name, NULL, CAST(sum(cnt) AS DOUBLE) / count(*)
FROM observation_dimensions GROUP BY weekday, season_name
UNION ALL
SELECT 'avg_by_month_weekend', month, CAST(is_weekend AS VARCHAR), NULL, CAST(sum(cnt) AS DOUBLE) / count(*)
FROM observation_dimensions GROUP BY month, is_weekend
