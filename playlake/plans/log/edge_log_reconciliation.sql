SELECT
    player_id, timestamp_text, event_type,
    count(*) FILTER (side = 'edge') AS accepted_count,
    count(*) FILTER (side = 'log') AS logged_count,
    CASE
        WHEN accepted_count = 0 THEN 'bypassed'
        WHEN logged_count < accepted_count THEN 'lost'
        ELSE 'repeated' END
        AS finding
FROM (
    SELECT player_id, timestamp_text, event_type, 'edge' AS side FROM accepted_requests
    UNION ALL SELECT player_id, timestamp_text, event_type, 'log' FROM log_events
)
GROUP BY player_id, timestamp_text, event_type
HAVING accepted_count != logged_count
