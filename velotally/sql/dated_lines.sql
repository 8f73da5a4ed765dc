-- Every export line with a readable hour and count, and when its file was exported.
SELECT feed_id, clock_hour AS ts, cnt, temperature AS t1, t2, hum, wind_speed, weather_code,
  CASE WHEN regexp_matches(is_holiday, '^\s*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$')
       THEN TRY_CAST(trim(is_holiday) AS DOUBLE) END AS is_holiday,
  CASE WHEN regexp_matches(is_weekend, '^\s*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$')
       THEN TRY_CAST(trim(is_weekend) AS DOUBLE) END AS is_weekend,
  season_code AS season, file_name, line_no, exported_at
FROM (
  SELECT *, CASE WHEN y BETWEEN 1 AND 9999 AND mo BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31 AND h BETWEEN 0 AND 23
                 THEN TRY_CAST(printf('%04d-%02d-%02d %02d:00:00', y, mo, d, h) AS TIMESTAMP) END AS clock_hour
  FROM (
    SELECT *,
      TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+)([: ]|$)', 1) AS BIGINT) AS y,
      TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+)([: ]|$)', 2) AS BIGINT) AS mo,
      TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+)([: ]|$)', 3) AS BIGINT) AS d,
      TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+)([: ]|$)', 4) AS BIGINT) AS h
    FROM parsed_lines
    WHERE cnt IS NOT NULL
  )
)
LEFT JOIN (SELECT DISTINCT file_name, exported_at FROM exports) USING (file_name)
WHERE clock_hour IS NOT NULL
