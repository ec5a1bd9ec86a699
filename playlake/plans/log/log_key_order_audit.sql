SELECT
    player_id,
    count(*) AS event_count,
    count(DISTINCT log_partition) AS partition_count,
    count(*) FILTER (msg_key IS DISTINCT FROM encode(player_id)) AS wrong_key_count,
    count(*) FILTER (event_time < newest_time) AS out_of_order_count
FROM (
    SELECT *, max(event_time) OVER (PARTITION BY player_id, log_partition ORDER BY log_offset) AS newest_time
    FROM log_events
)
GROUP BY player_id
