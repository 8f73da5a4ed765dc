SELECT hour, temperature_band, CAST(sum(cnt) AS DOUBLE) / count(*) AS avg_cnt
FROM observation_dimensions GROUP BY hour, temperature_band
