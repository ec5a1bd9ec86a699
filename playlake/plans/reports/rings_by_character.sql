SELECT character_name, CAST(sum(rings_collected) AS BIGINT) AS total_rings
FROM lake_events
GROUP BY character_name
ORDER BY total_rings DESC NULLS LAST
