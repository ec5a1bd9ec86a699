SELECT
    player_id, stay_no, zone_name,
    min(event_time) AS entered_at,
    lead(min(event_time)) OVER (PARTITION BY player_id ORDER BY stay_no) AS left_at,
    count(*) AS event_count,
    CAST(sum(rings_collected) AS BIGINT) AS total_rings
FROM (
    SELECT *, count(CASE WHEN previous_zone IS DISTINCT FROM zone_name THEN 1 END)
        OVER (PARTITION BY player_id ORDER BY step) AS stay_no
    FROM zone_steps
)
GROUP BY player_id, stay_no, zone_name
