-- Parsed data lines with their temperature band, wind band and season name.
SELECT *,
  CASE WHEN temperature < 10 THEN 'cold' WHEN temperature <= 20 THEN 'normal'
       WHEN temperature IS NOT NULL THEN 'warm' END AS temperature_band,
  CASE WHEN wind_speed <= 12 THEN 'no_wind' WHEN wind_speed <= 18 THEN 'windy'
       WHEN wind_speed IS NOT NULL THEN 'very_windy' END AS wind_band,
  CASE WHEN sx > -1 AND sx < 1 THEN 'spring' WHEN sx >= 1 AND sx < 2 THEN 'summer'
       WHEN sx >= 2 AND sx < 3 THEN 'fall' WHEN sx >= 3 AND sx < 4 THEN 'winter' END AS season
FROM (SELECT *, CASE WHEN isnan(season_code) THEN 0.0 ELSE season_code END AS sx FROM parsed_lines)
