SELECT player_id, max(current_score) AS final_score
FROM lake_events
GROUP BY player_id
ORDER BY final_score DESC NULLS LAST, player_id
LIMIT 10
