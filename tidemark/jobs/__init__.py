"""Runnable jobs: each takes a SparkSession and the folder of input tables.

The input folder holds one ``<name>.parquet`` table per name (for example
``txn_source.parquet``). Jobs that write tables do so in a fresh folder under
the session's shared root (``spark.checkpoint.dir``).
"""
