SELECT event_type, count(*) AS event_count FROM lake_events GROUP BY event_type ORDER BY event_count DESC
