"""Jobs: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs write the tables they produce to a fresh workspace folder under the
session's checkpoint directory and return the result read back.
"""
