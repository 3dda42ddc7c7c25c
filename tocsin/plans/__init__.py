"""Named queries: each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write tables accept an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
"""
