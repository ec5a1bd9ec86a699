SELECT log_partition, log_offset, CASE
    WHEN msg_value IS NULL THEN 'no_value'
    WHEN object.id IS NULL THEN 'not_object'
    WHEN player.text IS NULL THEN 'no_player_id'
    WHEN event.id IS NULL THEN 'no_event_type'
    WHEN loses_counter THEN 'bad_counter' END AS reason, msg_value
FROM event_log
LEFT JOIN payload_objects AS object
    ON object.source = 'log' AND object.part = log_partition AND object.id = log_offset
LEFT JOIN payload_members AS player
    ON player.source = 'log' AND player.part = log_partition AND player.id = log_offset AND name = 'playerId'
LEFT JOIN payload_events AS event
    ON event.source = 'log' AND event.part = log_partition AND event.id = log_offset
WHERE reason IS NOT NULL
