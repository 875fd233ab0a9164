"""deployscope: software-delivery analytics on Spark.

Turns deployment, commit, review, issue and coding-assistant records into a
validated deploy star, computes the four DORA metrics (deployment frequency,
lead time, change failure rate, time to recovery) by team, repository and
period, and measures how delivery changes when teams adopt AI coding tools.

Every operator is a DataFrame-to-DataFrame function built from Spark's own
expressions; table-level jobs take ``(spark, base_dir)`` where ``base_dir``
holds one Parquet file per input table.
"""

__version__ = "0.1.0"
