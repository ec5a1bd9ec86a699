SELECT window_start, zone_name, count(*) AS event_count, count(DISTINCT player_id) AS player_count
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, logged_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM log_events
)
GROUP BY window_start, zone_name
