SELECT *, false AS backfilled FROM lake_events
UNION ALL
SELECT *, true
FROM (SELECT * EXCLUDE (log_partition, log_offset) FROM positioned_events EXCEPT SELECT * FROM lake_events)
