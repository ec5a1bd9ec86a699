SELECT
    event_date,
    max(players) AS peak_players,
    first(event_time ORDER BY players DESC, event_time) AS peak_time
FROM (
    SELECT *, count(DISTINCT player_id) OVER (ORDER BY epoch_ms(event_time) RANGE 59999 PRECEDING) AS players
    FROM timed_lake
)
GROUP BY event_date
