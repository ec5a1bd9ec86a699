SELECT
    column_name,
    count(cell.column_name) AS row_count,
    count(cell.column_name) - count(text) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    count(DISTINCT text) AS distinct_count,
    min(IF(column_type = 'VARCHAR', length(text), try_cast(text AS BIGINT))) AS lowest,
    max(IF(column_type = 'VARCHAR', length(text), try_cast(text AS BIGINT))) AS highest
FROM (DESCRIBE lake_events)
LEFT JOIN (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM lake_events)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
) AS cell USING (column_name)
GROUP BY column_name
