SELECT user_id, event_timestamp, device IN ('iOS', 'Android') AS mobile FROM web_events WHERE traffic_source = 'email'
