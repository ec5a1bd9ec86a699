SELECT
    player_id,
    count(*) AS event_count,
    count(*) FILTER (rings_collected < 0 OR rings_collected > 99) AS bad_rings,
    count(*) FILTER (event_type NOT IN ('GAME_START', 'RING_COLLECTION', 'BOSS_BATTLE', 'GAME_OVER'))
        AS bad_types,
    count(*) - count(event_time) AS bad_times,
    count(DISTINCT character_name) AS character_count
FROM dated_lake
GROUP BY player_id
HAVING bad_rings + bad_types + bad_times > 0 OR character_count > 1
