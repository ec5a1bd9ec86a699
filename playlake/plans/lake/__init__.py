"""Lake table queries: data quality, maintenance and export."""
