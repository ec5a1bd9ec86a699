-- The lake's parse of every payload that is an event.
SELECT
    source, part, id,
    max(text) FILTER (name = 'playerId') AS player_id,
    max(text) FILTER (name = 'timestamp') AS timestamp_text,
    max(text) FILTER (name = 'gameTitle') AS game_title,
    max(text) FILTER (name = 'character') AS character_name,
    max(text) FILTER (name = 'zone') AS zone_name,
    max(counter) FILTER (name = 'ringsCollected') AS rings_collected,
    max(counter) FILTER (name = 'currentScore') AS current_score,
    max(text) FILTER (name = 'eventType') AS event_type,
    bool_or(name IN ('ringsCollected', 'currentScore') AND type != 'NULL' AND counter IS NULL)
        AS loses_counter
FROM (
    SELECT *, CASE WHEN type IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS INTEGER) END AS counter
    FROM payload_members
)
GROUP BY source, part, id
HAVING player_id IS NOT NULL AND event_type IS NOT NULL
