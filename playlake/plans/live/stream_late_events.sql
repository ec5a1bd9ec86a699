SELECT
    log_partition, log_offset, player_id,
    CASE WHEN delay_ms IS NULL THEN 'no_time' WHEN delay_ms > 0 THEN 'late' ELSE 'future' END AS reason,
    delay_ms
FROM delayed_events
WHERE delay_ms IS NULL OR abs(delay_ms) > 600000
