-- The complete object that each log record, archive line or request body starts with, if any.
-- DuckDB cannot stop after a first JSON value, so a pattern finds the closing brace, six levels deep.
SELECT source, part, id, object, trim(substr(text, length(object) + 1), E' \t\r\n') = '' AS is_alone
FROM (
    SELECT *, regexp_extract(
        text,
        '^\s*' || repeat('\{(?:[^{}"]|"(?:[^"\\]|\\.)*"|', 6) || repeat(')*\}', 6)) AS object
    FROM (
        SELECT 'log' AS source, log_partition AS part, log_offset AS id, try(decode(msg_value)) AS text
        FROM event_log
        UNION ALL SELECT 'archive', 0, line_id, line_text FROM archive_lines
        UNION ALL SELECT 'edge', 0, request_id, body FROM edge_requests
    )
)
WHERE json_valid(object)
