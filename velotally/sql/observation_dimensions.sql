-- hour_obs with the typed report keys: two-digit hour and month, weekday name, bands, season.
SELECT *,
  strftime(ts, '%H') AS hour,
  strftime(ts, '%m') AS month,
  dayname(ts) AS weekday,
  CASE WHEN t1 < 10 THEN 'cold' WHEN t1 <= 20 THEN 'normal' WHEN t1 IS NOT NULL THEN 'warm' END AS temperature_band,
  CASE WHEN wind_speed <= 12 THEN 'no_wind' WHEN wind_speed <= 18 THEN 'windy'
       WHEN wind_speed IS NOT NULL THEN 'very_windy' END AS wind_band,
  CASE WHEN sx > -1 AND sx < 1 THEN 'spring' WHEN sx >= 1 AND sx < 2 THEN 'summer'
       WHEN sx >= 2 AND sx < 3 THEN 'fall' WHEN sx >= 3 AND sx < 4 THEN 'winter' END AS season_name
FROM (SELECT *, CASE WHEN isnan(season) THEN 0.0 ELSE season END AS sx FROM hour_obs)
