"""Streaming jobs that run until all available data in the dataset is processed."""
