"""quarry: text, link, graph, stream, learning, table and access-policy analytics on Spark.

Every operator is a plain function from DataFrames to DataFrames built on Spark SQL,
Structured Streaming and ``pyspark.ml``.  ``quarry.plans`` binds the operators to a
folder of Parquet tables, one function per job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
