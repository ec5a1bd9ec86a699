-- The events of the log with the milliseconds from their time to their log time; null without a time.
SELECT *, (epoch_us(logged_at) - microsecond(logged_at) % 1000 - epoch_us(event_time)) // 1000 AS delay_ms
FROM log_events
