SELECT
    player_id,
    count(*) AS event_count,
    count(*) FILTER (current_score != running_score) AS mismatch_count,
    min(event_time) FILTER (current_score != running_score) AS first_mismatch_time,
    max(abs(current_score - running_score)) AS largest_difference
FROM scored_lake
GROUP BY player_id
HAVING mismatch_count > 0
