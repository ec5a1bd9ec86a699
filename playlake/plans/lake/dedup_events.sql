SELECT *, count(*) AS copies FROM lake_events GROUP BY ALL
