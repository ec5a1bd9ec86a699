SELECT
    name AS field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    name IN (
        'playerId', 'timestamp', 'gameTitle', 'character', 'zone', 'ringsCollected', 'currentScore',
        'eventType'
    ) AS in_schema,
    count(*) AS request_count,
    make_timestamp(epoch_us(min(received_at))) AS first_seen,
    make_timestamp(epoch_us(max(received_at))) AS last_seen
FROM payload_members JOIN edge_requests ON source = 'edge' AND id = request_id AND is_alone
GROUP BY 1, 2, 3
