SELECT
    event_date,
    CAST(sum(events) AS BIGINT) AS event_count,
    CAST(sum(new_events) AS BIGINT) AS new_events,
    CAST(sum(events) AS BIGINT) AS reported_events,
    first(player_id ORDER BY score DESC NULLS LAST, player_id) AS top_player,
    CAST(max(score) AS BIGINT) AS top_score
FROM (
    SELECT event_date, player_id, count(*) AS events, sum(is_new) AS new_events, sum(current_score) AS score
    FROM (
        SELECT event_date, player_id, current_score, 0 AS is_new FROM dated_lake
        UNION ALL
        SELECT CAST(event_time AS DATE), player_id, current_score, 1
        FROM log_events LEFT JOIN writer_range USING (log_partition)
        WHERE last_committed IS NULL OR log_offset >= last_committed
    )
    GROUP BY event_date, player_id
)
GROUP BY event_date
