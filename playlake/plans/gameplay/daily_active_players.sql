SELECT
    event_date,
    count(*) AS event_count,
    count(DISTINCT player_id) AS active_players,
    count(DISTINCT player_id) FILTER (event_date = first_date) AS new_players
FROM (SELECT *, min(event_date) OVER (PARTITION BY player_id) AS first_date FROM timed_lake)
GROUP BY event_date
