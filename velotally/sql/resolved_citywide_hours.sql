SELECT ts, cnt, file_name, exported_at FROM exported_hours WHERE feed_id = 100
