SELECT
    list_min([span FOR span IN [1, 10, 60, 600, 3600, 86400, 604800] IF span >= seconds]) AS within_seconds,
    count(*) AS event_count,
    CAST(sum(copies - 1) AS BIGINT) AS extra_copies
FROM (
    SELECT count(*) AS copies, (epoch_us(max(logged_at)) - epoch_us(min(logged_at))) / 1000000 AS seconds
    FROM log_events
    GROUP BY
        player_id, timestamp_text, game_title, character_name, zone_name, rings_collected, current_score,
        event_type
)
WHERE copies > 1
GROUP BY within_seconds
