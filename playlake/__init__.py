"""Game event ingestion, data lake maintenance and analytics on PySpark."""

__version__ = "0.2.0"
