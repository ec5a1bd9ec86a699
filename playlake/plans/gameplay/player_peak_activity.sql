SELECT
    player_id,
    max(events) AS peak_events,
    first(event_time ORDER BY events DESC, event_time) AS peak_time,
    CAST(max(rings) AS BIGINT) AS peak_rings
FROM (
    SELECT *, count(*) OVER last_minute AS events, sum(coalesce(rings_collected, 0)) OVER last_minute AS rings
    FROM timed_lake
    WINDOW last_minute AS (PARTITION BY player_id ORDER BY epoch_ms(event_time) RANGE 59999 PRECEDING)
)
GROUP BY player_id
