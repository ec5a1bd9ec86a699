SELECT zone_name, CAST(row_number() OVER (
    PARTITION BY zone_name ORDER BY sum(current_score) DESC NULLS LAST, player_id
) AS INTEGER) AS place, player_id, CAST(sum(current_score) AS BIGINT) AS total_score, count(*) AS event_count
FROM lake_events
GROUP BY zone_name, player_id
QUALIFY place <= 10
