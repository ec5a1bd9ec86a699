"""Predefined queries over a dataset directory; see :mod:`playlake.sources.dataset`.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any tables or checkpoints are written to a
new directory under ``spark.checkpoint.dir``, leaving the dataset unchanged. Queries that can be expressed
in SQL have an accompanying ``.sql`` file with a DuckDB reference implementation.
"""
