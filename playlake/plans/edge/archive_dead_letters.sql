SELECT line_id, CASE
    WHEN object.id IS NULL THEN 'not_object'
    WHEN player.text IS NULL THEN 'no_player_id'
    WHEN event.id IS NULL THEN 'no_event_type'
    WHEN event.loses_counter THEN 'bad_counter'
    WHEN NOT object.is_alone THEN 'trailing_text' END AS reason, line_text
FROM archive_lines
LEFT JOIN payload_objects AS object ON object.source = 'archive' AND object.id = line_id
LEFT JOIN payload_members AS player
    ON player.source = 'archive' AND player.id = line_id AND player.name = 'playerId'
LEFT JOIN payload_events AS event ON event.source = 'archive' AND event.id = line_id
WHERE reason IS NOT NULL
