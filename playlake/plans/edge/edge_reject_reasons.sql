SELECT
    CAST(received_at AS DATE) AS received_date,
    reason,
    count(*) AS request_count,
    min(request_id) AS first_request_id
FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM judged_requests WHERE reasons != '')
GROUP BY received_date, reason
