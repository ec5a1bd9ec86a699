-- The accepted requests with the lake rows that they become.
SELECT
    request_id, received_at,
    max(text) FILTER (name = 'playerId') AS player_id,
    max(text) FILTER (name = 'timestamp') AS timestamp_text,
    max(text) FILTER (name = 'character') AS character_name,
    max(text) FILTER (name = 'zone') AS zone_name,
    try_cast(max(text) FILTER (name = 'ringsCollected') AS INTEGER) AS rings_collected,
    try_cast(max(text) FILTER (name = 'currentScore') AS INTEGER) AS current_score,
    max(text) FILTER (name = 'eventType') AS event_type
FROM judged_requests JOIN request_fields USING (request_id)
WHERE reasons = ''
GROUP BY request_id, received_at
