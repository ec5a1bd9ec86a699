SELECT
    player_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS event_count,
    CAST(sum(rings_collected) AS BIGINT) AS total_rings
FROM (
    SELECT *, count(CASE WHEN pause_ms > 1800000 THEN 1 END)
        OVER (PARTITION BY player_id ORDER BY event_time) AS session_no
    FROM (
        SELECT *, epoch_ms(event_time) - lag(epoch_ms(event_time)) OVER (
            PARTITION BY player_id ORDER BY event_time) AS pause_ms
        FROM log_events
        WHERE event_time IS NOT NULL
    )
)
GROUP BY player_id, session_no
