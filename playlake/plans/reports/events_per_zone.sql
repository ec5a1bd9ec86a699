SELECT zone_name, count(*) AS event_count FROM lake_events GROUP BY zone_name ORDER BY event_count DESC
