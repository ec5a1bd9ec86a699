SELECT
    report_section,
    CAST(row_number() OVER (
        PARTITION BY report_section ORDER BY sum(amount) DESC NULLS LAST, group_name NULLS LAST
    ) AS INTEGER) AS place,
    group_name,
    CAST(sum(amount) AS BIGINT) AS amount,
    count(*) FILTER (event_date < DATE '2026-03-15') AS expired_rows,
    count(is_event) - count(*) FILTER (event_date < DATE '2026-03-15') AS kept_rows
FROM (
    SELECT 'total_events' AS report_section, NULL AS group_name, 0 AS amount, NULL AS event_date, NULL AS is_event
    UNION ALL SELECT 'total_events', NULL, 1, event_date, true FROM dated_lake
    UNION ALL SELECT 'events_by_type', event_type, 1, event_date, true FROM dated_lake
    UNION ALL SELECT 'top_players', player_id, current_score, event_date, true FROM dated_lake
    UNION ALL SELECT 'events_per_zone', zone_name, 1, event_date, true FROM dated_lake
    UNION ALL SELECT 'rings_by_character', character_name, rings_collected, event_date, true FROM dated_lake
)
GROUP BY report_section, group_name
QUALIFY report_section != 'top_players' OR place <= 10
