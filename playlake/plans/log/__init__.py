"""Event log queries: health checks, replay, and audits of produced and consumed records."""
