SELECT
    CAST(grouping(event_type, zone_name, character_name) AS INTEGER) AS rolled_up,
    event_type, zone_name, character_name,
    count(*) AS event_count,
    count(DISTINCT player_id) AS player_count,
    CAST(sum(rings_collected) AS BIGINT) AS total_rings,
    CAST(sum(current_score) AS BIGINT) AS total_score
FROM lake_events
GROUP BY CUBE (event_type, zone_name, character_name)
HAVING count(*) > 0
