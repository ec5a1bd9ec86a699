-- The events of the log as lake rows with their position.
SELECT * EXCLUDE (msg_key, logged_at, event_time) FROM log_events
