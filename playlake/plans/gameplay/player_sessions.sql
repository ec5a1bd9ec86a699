SELECT
    player_id, session_no,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS event_count,
    count(DISTINCT zone_name) AS zone_count,
    CAST(sum(rings_collected) AS BIGINT) AS total_rings,
    max(current_score) AS best_score
FROM (
    SELECT *, 1 + count(CASE WHEN pause_ms > 1800000 THEN 1 END)
        OVER (PARTITION BY player_id ORDER BY event_time) AS session_no
    FROM (
        SELECT *, epoch_ms(event_time) - lag(epoch_ms(event_time)) OVER (
            PARTITION BY player_id ORDER BY event_time) AS pause_ms
        FROM timed_lake
    )
)
GROUP BY player_id, session_no
