SELECT weekday, is_holiday, CAST(sum(cnt) AS DOUBLE) / count(*) AS avg_cnt
FROM parsed_lines WHERE weekday IS NOT NULL AND cnt IS NOT NULL AND is_holiday IS NOT NULL
GROUP BY weekday, is_holiday
