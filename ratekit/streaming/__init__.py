"""Structured Streaming jobs over an arriving rating log.

Each ``start_*`` function reads Parquet files landing in a folder, keeps its
state in a checkpoint folder and writes its result to a table, so a stopped
query restarts from the checkpoint without losing or repeating rows.
"""
