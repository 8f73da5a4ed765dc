-- Data lines of hour_lines with every report field read under the line rules:
-- headers dropped, split at every comma with trailing empty fields dropped,
-- counts as strict 32-bit integers, measurements under decimal syntax.
SELECT
  feed_id, file_name, line_no, line, ts, cnt_text, season_text,
  nullif(split_part(split_part(ts, ' ', 2), ':', 1), '') AS hour,
  nullif(split_part(ts, '-', 2), '') AS month,
  dayname(DATE '2000-01-01' + to_months((((y % 400) * 12 + mo + 4799) % 4800)::INTEGER)
          + to_days(((d + 6) % 7)::INTEGER)) AS weekday,
  CASE WHEN regexp_matches(cnt_text, '^[+-]?[0-9]+$') THEN TRY_CAST(cnt_text AS INTEGER) END AS cnt,
  CASE WHEN regexp_matches(f3, '^\s*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$')
       THEN TRY_CAST(regexp_replace(f3, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS temperature,
  CASE WHEN regexp_matches(f4, '^\s*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$')
       THEN TRY_CAST(regexp_replace(f4, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS t2,
  CASE WHEN regexp_matches(f5, '^\s*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$')
       THEN TRY_CAST(regexp_replace(f5, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS hum,
  CASE WHEN regexp_matches(f6, '^\s*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$')
       THEN TRY_CAST(regexp_replace(f6, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS wind_speed,
  CASE WHEN regexp_matches(f7, '^\s*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$')
       THEN TRY_CAST(regexp_replace(f7, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS weather_code,
  f8 AS is_holiday,
  f9 AS is_weekend,
  CASE WHEN regexp_matches(season_text, '^\s*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$')
       THEN TRY_CAST(regexp_replace(season_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS season_code
FROM (
  SELECT *,
    TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+)', 1) AS BIGINT) AS y,
    TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+)', 2) AS BIGINT) AS mo,
    TRY_CAST(regexp_extract(ts, '^([0-9]+)-([0-9]+)-([0-9]+)', 3) AS BIGINT) AS d
  FROM (
    SELECT feed_id, file_name, line_no, line,
      f[1] AS ts, f[2] AS cnt_text, f[3] AS f3, f[4] AS f4, f[5] AS f5, f[6] AS f6, f[7] AS f7,
      f[8] AS f8, f[9] AS f9, f[10] AS season_text
    FROM (
      SELECT *,
        CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []::VARCHAR[]
             ELSE string_split(rtrim(line, ','), ',') END AS f
      FROM hour_lines
      WHERE NOT starts_with(line, 'timestamp')
    )
  )
)
