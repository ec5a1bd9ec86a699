-- Every request with the reasons for its rejection, which are empty if it is accepted.
SELECT
    request_id, make_timestamp(epoch_us(received_at)) AS received_at, body,
    coalesce(faults, 'not_object') AS reasons
FROM edge_requests
LEFT JOIN (
    SELECT request_id, coalesce(string_agg(name || ':' || CASE
        WHEN type IS NULL THEN CASE WHEN is_required THEN 'missing' END
        WHEN NOT is_counter THEN CASE WHEN type != 'VARCHAR' THEN 'type' END
        WHEN type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR try_cast(text AS DOUBLE) % 1 != 0 THEN 'type'
        WHEN try_cast(text AS DOUBLE) < 0 THEN 'negative' END, ',' ORDER BY place), '') AS faults
    FROM request_fields
    GROUP BY request_id
) USING (request_id)
