SELECT player_id, CAST(sum(current_score) AS BIGINT) AS total_score
FROM lake_events
GROUP BY player_id
ORDER BY total_score DESC NULLS LAST, player_id
LIMIT 10
