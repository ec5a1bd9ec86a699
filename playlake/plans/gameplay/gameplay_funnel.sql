WITH RECURSIVE reached AS (
    SELECT player_id, event_date, 1 AS stage, min(event_time) AS reached_at
    FROM timed_lake
    WHERE event_type = 'GAME_START'
    GROUP BY player_id, event_date
    UNION ALL
    SELECT player_id, event_date, stage + 1, min(event_time)
    FROM reached JOIN timed_lake USING (player_id, event_date)
    WHERE event_type = ['RING_COLLECTION', 'BOSS_BATTLE', 'GAME_OVER'][stage] AND event_time > reached_at
    GROUP BY player_id, event_date, stage
)
SELECT
    event_date,
    count(*) FILTER (stage = 1) AS started,
    count(*) FILTER (stage = 2) AS collected,
    count(*) FILTER (stage = 3) AS battled,
    count(*) FILTER (stage = 4) AS finished
FROM reached
GROUP BY event_date
