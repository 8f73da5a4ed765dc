SELECT feed_id, file_name, line_no, line, reports FROM (
  SELECT *, list_filter([
      CASE WHEN hour IS NULL OR cnt IS NULL THEN 'total_by_hour' END,
      CASE WHEN hour IS NULL OR cnt IS NULL OR temperature_band IS NULL THEN 'avg_by_hour_temperature' END,
      CASE WHEN hour IS NULL OR cnt IS NULL OR wind_band IS NULL THEN 'avg_by_hour_wind' END,
      CASE WHEN weekday IS NULL OR cnt IS NULL OR is_holiday IS NULL THEN 'avg_by_weekday_holiday' END,
      CASE WHEN weekday IS NULL OR cnt IS NULL OR season IS NULL THEN 'avg_by_weekday_season' END,
      CASE WHEN month IS NULL OR cnt IS NULL OR is_weekend IS NULL THEN 'avg_by_month_weekend' END
    ], lambda x: x IS NOT NULL) AS reports
  FROM banded_lines
) WHERE len(reports) > 0
