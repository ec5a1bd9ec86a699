SELECT player_id, event_time AS last_time, current_score, zone_name, CASE
    WHEN is_seed THEN 'unchanged'
    WHEN bool_or(is_seed) OVER (PARTITION BY player_id) THEN 'updated'
    ELSE 'inserted' END AS outcome
FROM (
    SELECT player_id, event_time, current_score, zone_name, true AS is_seed FROM timed_lake
    UNION ALL
    SELECT player_id, event_time, current_score, zone_name, false FROM log_events WHERE event_time IS NOT NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY player_id
    ORDER BY event_time DESC, current_score DESC NULLS LAST, zone_name DESC NULLS LAST, is_seed DESC)
