"""facetflow: typed ingest, totals, facets, search, message streams and load checks on Spark.

Every operator takes and returns a ``pyspark.sql.DataFrame`` and stays lazy; only the
sinks and the stream runners execute.  The ready-made jobs in :mod:`facetflow.plans`
and :mod:`facetflow.streaming` take ``(spark, tables_dir)`` and return a DataFrame.
"""

__version__ = "0.1.0"
