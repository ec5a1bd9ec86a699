-- Timed events with the score that the player's rings add up to.
SELECT *, CAST(sum(10 * CAST(coalesce(rings_collected, 0) AS BIGINT)) OVER (
    PARTITION BY player_id ORDER BY event_time, current_score NULLS FIRST, rings_collected NULLS FIRST
    ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_score
FROM timed_lake
