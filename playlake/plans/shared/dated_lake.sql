-- The lake with each event's time and day in UTC, both null where the timestamp is unreadable.
SELECT *, CAST(event_time AS DATE) AS event_date
FROM (
    SELECT *, CASE
        WHEN NOT starts_with(timestamp_text, '0000') AND regexp_full_match(
            timestamp_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?(Z|[+-]\d\d:[0-5]\d)')
        THEN make_timestamp(epoch_us(try_cast(timestamp_text AS TIMESTAMPTZ))) END AS event_time
    FROM lake_events
)
