SELECT hour, temperature_band, CAST(sum(cnt) AS DOUBLE) / count(*) AS avg_cnt
FROM banded_lines WHERE hour IS NOT NULL AND cnt IS NOT NULL AND temperature_band IS NOT NULL
GROUP BY hour, temperature_band
