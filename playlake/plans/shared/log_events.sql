-- The events of the log with their position, key, log time and event time.
SELECT
    log_partition, log_offset, msg_key, make_timestamp(epoch_us(logged_at)) AS logged_at,
    event.* EXCLUDE (source, part, id, loses_counter),
    CASE
        WHEN NOT starts_with(timestamp_text, '0000') AND regexp_full_match(
            timestamp_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?(Z|[+-]\d\d:[0-5]\d)')
        THEN make_timestamp(epoch_us(try_cast(timestamp_text AS TIMESTAMPTZ))) END AS event_time
FROM payload_events AS event
JOIN event_log ON source = 'log' AND part = log_partition AND id = log_offset
