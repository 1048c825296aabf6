"""The named queries. Each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``.
"""
