"""Ingest service queries: validation, traffic metrics, and the log and buffer ingestion routes."""
