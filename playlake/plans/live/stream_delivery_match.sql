SELECT request_id, min(logged_at) IS NOT NULL AS delivered, min(logged_at) AS first_logged_at
FROM accepted_requests AS request
LEFT JOIN log_events AS event
    ON event.player_id = request.player_id
    AND event.timestamp_text = request.timestamp_text
    AND event.event_type = request.event_type
    AND logged_at BETWEEN received_at AND received_at + INTERVAL 60 SECOND
GROUP BY request_id
