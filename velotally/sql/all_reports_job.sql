SELECT 'total_by_hour' AS report, hour AS key1, CAST(NULL AS VARCHAR) AS key2,
       CAST(sum(cnt) AS BIGINT) AS total_cnt, CAST(NULL AS DOUBLE) AS avg_cnt
FROM banded_lines WHERE hour IS NOT NULL AND cnt IS NOT NULL GROUP BY hour
UNION ALL
SELECT 'avg_by_hour_temperature', hour, temperature_band, NULL, CAST(sum(cnt) AS DOUBLE) / count(*)
FROM banded_lines WHERE hour IS NOT NULL AND cnt IS NOT NULL AND temperature_band IS NOT NULL
GROUP BY hour, temperature_band
UNION ALL
SELECT 'avg_by_hour_wind', hour, wind_band, NULL, CAST(sum(cnt) AS DOUBLE) / count(*)
FROM banded_lines WHERE hour IS NOT NULL AND cnt IS NOT NULL AND wind_band IS NOT NULL
GROUP BY hour, wind_band
UNION ALL
SELECT 'avg_by_weekday_holiday', weekday, is_holiday, NULL, CAST(sum(cnt) AS DOUBLE) / count(*)
FROM banded_lines WHERE weekday IS NOT NULL AND cnt IS NOT NULL AND is_holiday IS NOT NULL
GROUP BY weekday, is_holiday
UNION ALL
SELECT 'avg_by_weekday_season', weekday, season, NULL, CAST(sum(cnt) AS DOUBLE) / count(*)
FROM banded_lines WHERE weekday IS NOT NULL AND cnt IS NOT NULL AND season IS NOT NULL
GROUP BY weekday, season
UNION ALL
SELECT 'avg_by_month_weekend', month, is_weekend, NULL, CAST(sum(cnt) AS DOUBLE) / count(*)
FROM banded_lines WHERE month IS NOT NULL AND cnt IS NOT NULL AND is_weekend IS NOT NULL
GROUP BY month, is_weekend
