SELECT
    player_id,
    count(*) AS event_count,
    count(*) FILTER (previous_zone != zone_name) AS transition_count,
    transition_count / nullif(event_count - 1, 0) AS transition_rate
FROM zone_steps
GROUP BY player_id
