SELECT CAST(row_number() OVER (ORDER BY hour) AS INTEGER) AS line_no,
       '(' || hour || ',' || CAST(total_cnt AS VARCHAR) || ')' AS line
FROM (SELECT strftime(ts, '%H') AS hour, CAST(sum(cnt) AS BIGINT) AS total_cnt FROM hour_obs GROUP BY 1)
