SELECT
    log_partition,
    lag(log_offset) OVER in_order + 1 AS first_missing,
    log_offset - 1 AS last_missing,
    log_offset - first_missing AS missing_count,
    make_timestamp(epoch_us(lag(logged_at) OVER in_order)) AS logged_before,
    make_timestamp(epoch_us(logged_at)) AS logged_after
FROM event_log
WINDOW in_order AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY missing_count > 0
