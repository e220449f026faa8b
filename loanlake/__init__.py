"""loanlake: incremental lending-data loads on Apache Spark.

Three landed feeds (customer extracts, monthly credit-risk snapshots and loan
transactions) are loaded file by file into bronze tables, cleaned and upserted
into silver tables, and joined and aggregated into gold loan features.  Every
step is a DataFrame transformation that Catalyst plans; only scalars such as a
load bookmark ever reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
