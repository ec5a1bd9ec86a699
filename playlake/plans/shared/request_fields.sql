-- Each event field of each body that is exactly one JSON object; a missing field has no type.
SELECT object.id AS request_id, field.*, member.type, member.text
FROM payload_objects AS object
JOIN (VALUES
    (1, 'playerId', true, false), (2, 'timestamp', true, false), (3, 'gameTitle', false, false),
    (4, 'character', false, false), (5, 'zone', false, false), (6, 'ringsCollected', false, true),
    (7, 'currentScore', false, true), (8, 'eventType', true, false)
) AS field(place, name, is_required, is_counter) ON object.source = 'edge' AND object.is_alone
LEFT JOIN payload_members AS member
    ON member.source = 'edge' AND member.id = object.id AND member.name = field.name
