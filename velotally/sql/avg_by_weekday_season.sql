SELECT weekday, season_name AS season, CAST(sum(cnt) AS DOUBLE) / count(*) AS avg_cnt
FROM observation_dimensions GROUP BY weekday, season_name
