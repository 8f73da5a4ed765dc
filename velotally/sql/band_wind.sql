SELECT feed_id, ts, loaded_at, wind_speed, wind_band FROM observation_dimensions
