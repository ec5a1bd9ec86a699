SELECT
    player_id,
    date_trunc('minute', event_time) AS window_start,
    count(*) AS event_count,
    CAST(sum(rings_collected) AS BIGINT) AS total_rings,
    max(current_score) AS best_score
FROM log_events
WHERE event_time IS NOT NULL
GROUP BY player_id, window_start
