-- The events that the lake writer has not committed, as lake rows.
SELECT event.* EXCLUDE (log_partition, log_offset)
FROM positioned_events AS event
LEFT JOIN writer_range AS writer ON writer.log_partition = event.log_partition
WHERE last_committed IS NULL OR log_offset >= last_committed
