SELECT
    cohort_date,
    CAST(event_date - cohort_date AS INTEGER) AS day_offset,
    cohort_size,
    count(DISTINCT player_id) AS active_players,
    active_players / cohort_size AS retention
FROM timed_lake
JOIN (
    SELECT player_id, min(event_date) AS cohort_date,
        count(*) OVER (PARTITION BY min(event_date)) AS cohort_size
    FROM timed_lake
    GROUP BY player_id
) USING (player_id)
GROUP BY cohort_date, day_offset, cohort_size
