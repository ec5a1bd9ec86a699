"""Event sources and sinks: tables, logs, NDJSON directories and scratch storage."""
