SELECT
    time_bucket(INTERVAL 10 SECOND, make_timestamp(epoch_us(pushed_at))) AS cycle_start,
    count(*) AS event_count,
    CAST(sum(strlen(entry_text) + 1) AS BIGINT) AS byte_count,
    CAST((byte_count * 10 + 512) // 1024 * 0.1 AS DECIMAL(18, 1)) AS kilobytes
FROM buffer_entries
GROUP BY cycle_start
