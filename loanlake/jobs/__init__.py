"""Runnable jobs: each takes a SparkSession and the folder of feed tables.

A job reads the landed feeds (``<tables_dir>/<feed>.parquet``), runs the
library's plans over all of them and returns the resulting DataFrame.  Jobs
that maintain tables write them into a fresh table store under the session's
``spark.checkpoint.dir``.
"""
