"""cairn: warehouse modelling on Spark.

Cumulative dimension snapshots, type-2 change histories, activity date lists
and bitmasks, per-day metric arrays, deduplication, star joins over bucketed
tables, tie-preserving leaderboards, key checks and Parquet layout reports.
Every operator is a DataFrame -> DataFrame function built from Spark
built-ins, so Catalyst plans it and it runs unchanged on a cluster.
"""

__version__ = "0.1.0"
