SELECT
    previous_zone AS from_zone,
    zone_name AS to_zone,
    count(*) AS move_count,
    count(DISTINCT player_id) AS player_count,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_zone) AS move_share
FROM zone_steps
WHERE previous_zone != zone_name
GROUP BY previous_zone, zone_name
