-- The lake events that have a time.
SELECT * FROM dated_lake WHERE event_time IS NOT NULL
