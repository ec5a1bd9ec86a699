SELECT
    player_id,
    count(*) AS event_count,
    CAST(sum(rings_collected) AS BIGINT) AS total_rings,
    CAST(sum(current_score) AS BIGINT) AS total_score,
    max(current_score) AS final_score,
    rank() OVER (ORDER BY sum(current_score) DESC NULLS LAST) AS score_rank
FROM lake_events
GROUP BY player_id
