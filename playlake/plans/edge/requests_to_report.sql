SELECT report_section, CAST(row_number() OVER (
    PARTITION BY report_section ORDER BY amount DESC NULLS LAST, group_name NULLS LAST
) AS INTEGER) AS place, group_name, CAST(amount AS BIGINT) AS amount
FROM (
    SELECT 'total_events' AS report_section, NULL AS group_name, count(*) AS amount FROM accepted_requests
    UNION ALL SELECT 'events_by_type', event_type, count(*) FROM accepted_requests GROUP BY 2
    UNION ALL SELECT 'top_players', player_id, sum(current_score) FROM accepted_requests GROUP BY 2
    UNION ALL SELECT 'events_per_zone', zone_name, count(*) FROM accepted_requests GROUP BY 2
    UNION ALL SELECT 'rings_by_character', character_name, sum(rings_collected)
    FROM accepted_requests GROUP BY 2
)
QUALIFY report_section != 'top_players' OR place <= 10
