SELECT
    player_id,
    CASE
        WHEN max(delay_ms) < -600000 THEN 'ahead'
        WHEN min(delay_ms) <= 600000 THEN NULL
        WHEN max(steady_at) > min(steady_at) + INTERVAL 30 MINUTE THEN 'behind'
        ELSE 'undecided'
    END AS finding,
    count(*) AS event_count,
    min(delay_ms) AS least_delay_ms,
    max(delay_ms) AS greatest_delay_ms
FROM (
    SELECT *, if(delay_ms <= min(delay_ms) OVER (PARTITION BY player_id) + 60000,
                 date_trunc('minute', logged_at), NULL) AS steady_at
    FROM delayed_events
    WHERE delay_ms IS NOT NULL
)
GROUP BY player_id
HAVING finding IS NOT NULL
