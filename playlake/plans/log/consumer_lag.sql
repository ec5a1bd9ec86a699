WITH positions AS (
    SELECT consumer.consumer_name, part.log_partition, (
        SELECT max(next_offset) FROM consumer_offsets AS batch
        WHERE batch.consumer_name = consumer.consumer_name AND batch.log_partition = part.log_partition
            AND committed_at IS NOT NULL
    ) AS committed_offset
    FROM (SELECT DISTINCT consumer_name FROM consumer_offsets) AS consumer,
        (SELECT DISTINCT log_partition FROM event_log) AS part
), records AS (
    SELECT *, coalesce(log_offset >= committed_offset, true) AS is_pending
    FROM positions JOIN event_log USING (log_partition)
)
SELECT
    consumer_name, log_partition, committed_offset,
    count(*) FILTER (is_pending) AS pending_records,
    CAST(coalesce(sum(octet_length(msg_value)) FILTER (is_pending), 0) AS BIGINT) AS pending_bytes,
    make_timestamp(epoch_us(min(logged_at) FILTER (is_pending))) AS oldest_pending_at,
    greatest(min(log_offset) - committed_offset, 0) AS expired_offsets
FROM records
GROUP BY consumer_name, log_partition, committed_offset
