SELECT * EXCLUDE (log_partition, log_offset) FROM positioned_events
