SELECT
    log_partition, log_offset, player_id, current_score,
    lag(current_score) OVER (PARTITION BY player_id, log_partition ORDER BY log_offset)
        + 10 * CAST(rings_collected AS BIGINT) AS expected_score
FROM log_events
WHERE rings_collected IS NOT NULL AND current_score IS NOT NULL
QUALIFY current_score != expected_score
