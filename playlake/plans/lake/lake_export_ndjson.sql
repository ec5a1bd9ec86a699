-- Merging into an empty object leaves the null members out.
SELECT CAST(json_merge_patch('{}', json_object(
    'playerId', player_id, 'timestamp', timestamp_text, 'gameTitle', game_title, 'character', character_name,
    'zone', zone_name, 'ringsCollected', rings_collected, 'currentScore', current_score,
    'eventType', event_type
)) AS VARCHAR) AS line_text
FROM lake_events
