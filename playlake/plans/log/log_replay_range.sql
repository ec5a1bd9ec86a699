SELECT event.*
FROM positioned_events AS event JOIN writer_range USING (log_partition)
WHERE log_offset >= first_committed AND log_offset < last_committed
