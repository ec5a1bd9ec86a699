SELECT
    log_partition, hour_start,
    count(*) AS record_count,
    CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
    count(DISTINCT msg_key) AS key_count,
    first(msg_key ORDER BY key_records DESC, msg_key) AS top_key,
    max(key_records) AS top_key_records
FROM (
    SELECT
        *,
        date_trunc('hour', make_timestamp(epoch_us(logged_at))) AS hour_start,
        count(msg_key) OVER (PARTITION BY log_partition, hour_start, msg_key) AS key_records
    FROM event_log
)
GROUP BY log_partition, hour_start
