-- The top-level members of each payload object; the last repeat of a name wins.
SELECT source, part, payload.id, is_alone, member.key AS name, member.type, member.value ->> '$' AS text
FROM payload_objects AS payload, json_each(payload.object) AS member
QUALIFY member.id = max(member.id) OVER (PARTITION BY source, part, payload.id, member.key)
