SELECT * FROM lake_events UNION ALL SELECT * FROM unread_events
