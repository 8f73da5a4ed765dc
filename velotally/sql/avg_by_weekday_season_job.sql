SELECT weekday, season, CAST(sum(cnt) AS DOUBLE) / count(*) AS avg_cnt
FROM banded_lines WHERE weekday IS NOT NULL AND cnt IS NOT NULL AND season IS NOT NULL
GROUP BY weekday, season
