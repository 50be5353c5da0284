"""Stream sources and runners.

Every job keeps its progress in a checkpoint location, so a restart resumes after the last
committed micro-batch.  ``trigger(availableNow=True)`` processes everything available and
stops, which is how a scheduled job drains a topic or a folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from facetflow.operators.merge import upsert


def table_stream(
    spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files_per_trigger: int | None = None, **options
) -> DataFrame:
    """A stream over the files of a table folder; new files become new micro-batches.

    ``path`` may be a folder of files, also one laid out by partition columns, or a single
    file, which is then delivered as one micro-batch.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream source takes a folder or a pattern; this pattern matches just the path, file or folder.
    path = path.rstrip("/")
    return reader.option("basePath", path.rpartition("/")[0]).load(f"{path[:-1]}[{path[-1]}]")


def run_available(writer, checkpoint: str, timeout_s: int | None = None) -> StreamingQuery:
    """Start ``writer`` (a DataStreamWriter) on everything available, wait for it to finish.

    A stream may take as long as it needs, unless the caller sets ``timeout_s``.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s)
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream did not drain within {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


def upsert_batches(path: str, keys: Sequence[str], combine=None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch into the table at ``path``.

    Fed with full current values per key (an update-mode aggregation), a replayed
    micro-batch writes the same rows again, so the table does not change.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, path, batch, keys, combine=combine)

    return apply
