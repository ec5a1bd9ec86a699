SELECT
    request_id,
    max(words) FILTER (name = 'playerId') AS player_id,
    max(words) FILTER (name = 'timestamp') AS timestamp_text,
    max(words) FILTER (name = 'gameTitle') AS game_title,
    max(words) FILTER (name = 'character') AS character_name,
    max(words) FILTER (name = 'zone') AS zone_name,
    try_cast(max(number) FILTER (name = 'ringsCollected') AS BIGINT) AS rings_collected,
    try_cast(max(number) FILTER (name = 'currentScore') AS BIGINT) AS current_score,
    max(words) FILTER (name = 'eventType') AS event_type
FROM (
    SELECT *, CASE WHEN type NOT IN ('OBJECT', 'ARRAY') THEN coalesce(text, '') END AS words, CASE
        WHEN type = 'NULL' THEN '0'
        WHEN type = 'BOOLEAN' THEN IF(text = 'true', '1', '0')
        WHEN type = 'VARCHAR' THEN CASE WHEN regexp_full_match(text, '[0-9]+') THEN text END
        WHEN try_cast(text AS DOUBLE) >= 0 AND try_cast(text AS DOUBLE) % 1 = 0 THEN text END AS number
    FROM request_fields
)
GROUP BY request_id
HAVING bool_and(IF(type IS NULL, NOT is_required, IF(is_counter, number, words) IS NOT NULL))
