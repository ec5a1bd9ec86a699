SELECT
    * EXCLUDE (side),
    count(*) FILTER (side = 'log') AS log_count,
    count(*) FILTER (side = 'lake') AS lake_count
FROM (
    SELECT *, 'lake' AS side FROM lake_events
    UNION ALL
    SELECT event.* EXCLUDE (log_partition, log_offset), 'log'
    FROM positioned_events AS event JOIN writer_range USING (log_partition)
    WHERE log_offset < last_committed
)
GROUP BY ALL
HAVING log_count > 0 AND log_count != lake_count
