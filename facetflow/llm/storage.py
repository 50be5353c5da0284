"""Intermediate tables of one run, written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.session import workspace


class Scratch:
    """Tables that one run writes under ``spark.checkpoint.dir`` and reads again.

    A written table cuts the lineage: a lost executor costs the tasks it ran, not
    the steps before them.  The tables stay until the shared folder is cleaned,
    because the DataFrames returned to callers read them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = workspace(spark, job)
        self.tables = 0

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        """Write ``rows`` once and return the table as read back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables:03d}"
        rows.write.options(**options).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def only(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns; the given table may have any others besides."""
    return docs.select(*[F.col(c) for c in columns])
