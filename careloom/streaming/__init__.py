"""Streaming jobs that incrementally update warehouse tables.

Each job takes streaming DataFrames, for example from ``read_source_stream``, and a ``Warehouse``.
It processes all available data and returns; calling it again resumes from the checkpoint.
"""
