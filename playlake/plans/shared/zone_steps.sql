-- Timed events that have a zone, with the zone of the player's previous such event.
SELECT *, lag(zone_name) OVER in_order AS previous_zone, row_number() OVER in_order AS step
FROM timed_lake
WHERE zone_name IS NOT NULL
WINDOW in_order AS (PARTITION BY player_id ORDER BY event_time, current_score NULLS FIRST, zone_name)
