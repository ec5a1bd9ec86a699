SELECT
    player_id,
    count(*) AS event_count,
    count(*) FILTER (is_new) AS new_events,
    CAST(sum(rings_collected) AS BIGINT) AS total_rings,
    CAST(sum(current_score) AS BIGINT) AS total_score
FROM (SELECT *, false AS is_new FROM lake_events UNION ALL SELECT *, true FROM unread_events)
GROUP BY player_id
