SELECT
    CAST(second_start AS DATE) AS received_date,
    count(*) AS request_count,
    first(second_start ORDER BY requests DESC, second_start) AS peak_start,
    max(requests) AS peak_requests,
    max(requests) / 60 AS peak_per_second
FROM (
    SELECT *, count(*) OVER (
        ORDER BY second_start RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS requests
    FROM (
        SELECT date_trunc('second', make_timestamp(epoch_us(received_at))) AS second_start FROM edge_requests
    )
)
GROUP BY received_date
