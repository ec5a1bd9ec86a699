SELECT consumer_name, log_partition, count(*) AS record_count, min(log_offset) AS first_offset,
    max(log_offset) AS last_offset
FROM (
    SELECT 'lake' AS consumer_name, log_partition, log_offset FROM log_events
    UNION ALL SELECT 'raw', log_partition, log_offset FROM event_log
)
GROUP BY consumer_name, log_partition
