SELECT count(*) AS total_events FROM lake_events
