SELECT feed_id, ts, loaded_at, t1, temperature_band FROM observation_dimensions
