SELECT
    time_bucket(INTERVAL 2 SECOND, received_at) AS round_start,
    count(*) AS request_count,
    count(*) FILTER (reasons = '') AS accepted_count,
    count(*) FILTER (reasons != '') AS rejected_count,
    count(*) / 2 AS requests_per_second
FROM judged_requests
GROUP BY round_start
