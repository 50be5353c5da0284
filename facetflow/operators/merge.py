"""Keyed upserts on plain Parquet tables.

The table is laid out in hash buckets of its key (``_bucket`` folders).  An upsert reads
only the buckets its new rows fall in, merges them with the new rows, cuts the lineage
with a reliable checkpoint and overwrites just those buckets (dynamic partition
overwrite).  Writing the same updates again yields the same table, which makes the
upsert safe for replayed stream micro-batches when the updates carry full values.

Buckets are split as the table grows: once one holds too many rows, the table is written
anew with more of them and readers are switched over.  So an upsert of a few keys rewrites
a bounded number of rows, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.operators.aggregate import null_safe_equal
from facetflow.session import checkpoint_dir
from facetflow.sinks.tables import current_version, new_version, read_current, switch_to

BUCKET = "_bucket"
#: Rows from which a bucket is split.
BUCKET_ROWS = 1_000_000


def bucket_of(keys: Sequence[str], buckets: int):
    """Bucket number of a key tuple; null keys hash like any other value."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def write_buckets(rows: DataFrame, folder: str) -> None:
    writer = rows.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BUCKET).parquet(folder)


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    bucket_rows: int = BUCKET_ROWS,
) -> None:
    """Insert or replace rows of ``updates`` by ``keys`` (null-safe) in the table at ``path``.

    ``combine(existing_matches, updates)`` may decide the merged row for keys present on
    both sides (for example keep the later reading); by default the update wins.  Only the
    touched buckets are read and rewritten.
    """
    keys = list(keys)
    checkpoint_dir(spark)
    incoming = updates.checkpoint(eager=True)
    version, count = current_version(spark, path), incoming.count()
    if not count:
        return
    buckets = version.buckets if version else 2 * count // bucket_rows + 1
    incoming = incoming.withColumn(BUCKET, bucket_of(keys, buckets))
    if version is None:
        folder = new_version(path)
        write_buckets(incoming, folder)
        switch_to(spark, path, folder, buckets)
        return
    columns, folder = incoming.columns, f"{path}/data/{version.folder}"
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]  # at most `buckets` values
    existing = spark.read.parquet(folder).where(F.col(BUCKET).isin(touched)).select(*columns)
    untouched = existing.join(incoming, null_safe_equal(existing, incoming, keys), "left_anti")
    if combine is None:
        fresh = incoming
    else:
        both = existing.join(incoming.select(*keys), null_safe_equal(existing, incoming, keys), "left_semi")
        fresh = combine(both, incoming).select(*columns)
    merged = untouched.unionByName(fresh).checkpoint(eager=True)
    write_buckets(merged, folder)
    largest = merged.groupBy(BUCKET).count().agg(F.max("count")).first()[0]
    if largest > bucket_rows:
        buckets *= 2 * largest // bucket_rows
        wider = new_version(path)
        write_buckets(spark.read.parquet(folder).withColumn(BUCKET, bucket_of(keys, buckets)), wider)
        switch_to(spark, path, wider, buckets)


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The table without its bucket column."""
    return read_current(spark, path).drop(BUCKET)
