SELECT event_date, report_section, CAST(row_number() OVER (
    PARTITION BY event_date, report_section ORDER BY amount DESC NULLS LAST, group_name NULLS LAST
) AS INTEGER) AS place, group_name, CAST(amount AS BIGINT) AS amount
FROM (
    SELECT event_date, 'total_events' AS report_section, NULL AS group_name, count(*) AS amount
    FROM dated_lake GROUP BY 1
    UNION ALL SELECT event_date, 'events_by_type', event_type, count(*) FROM dated_lake GROUP BY 1, 3
    UNION ALL SELECT event_date, 'top_players', player_id, sum(current_score) FROM dated_lake GROUP BY 1, 3
    UNION ALL SELECT event_date, 'events_per_zone', zone_name, count(*) FROM dated_lake GROUP BY 1, 3
    UNION ALL SELECT event_date, 'rings_by_character', character_name, sum(rings_collected)
    FROM dated_lake GROUP BY 1, 3
)
QUALIFY report_section != 'top_players' OR place <= 10
