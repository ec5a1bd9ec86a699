WITH steps AS (
    SELECT *, row_number() OVER (
        PARTITION BY player_id
        ORDER BY event_time, current_score NULLS FIRST, event_type, rings_collected NULLS FIRST) AS step
    FROM (SELECT DISTINCT * FROM timed_lake)
), runs AS (
    SELECT *, count(CASE WHEN event_type = 'GAME_START' THEN 1 END)
        OVER (PARTITION BY player_id ORDER BY step) AS run_no
    FROM steps
), ended AS (
    SELECT *, min(step) FILTER (event_type = 'GAME_OVER') OVER (PARTITION BY player_id, run_no) AS last_step
    FROM runs
)
SELECT
    player_id, run_no,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    min(last_step) IS NOT NULL AS finished,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'BOSS_BATTLE') AS boss_battles,
    CAST(sum(rings_collected) AS BIGINT) AS total_rings
FROM ended
WHERE run_no > 0 AND (last_step IS NULL OR step <= last_step)
GROUP BY player_id, run_no
