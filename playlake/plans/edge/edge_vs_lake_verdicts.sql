SELECT
    reasons = '' AS edge_accepted,
    CASE WHEN id IS NULL THEN 'dropped' WHEN loses_counter THEN 'nulled' ELSE 'kept' END AS lake_verdict,
    count(*) AS request_count,
    min(request_id) AS first_request_id
FROM judged_requests LEFT JOIN payload_events ON source = 'edge' AND id = request_id
GROUP BY edge_accepted, lake_verdict
