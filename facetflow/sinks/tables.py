"""Table sinks on Parquet folders (any Hadoop file system).

Writes run on the executors; nothing is pulled through the Spark driver.  Counts come from
``DataFrame.observe`` metrics gathered during the write itself, not from extra scans.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("facetflow")

#: Set on the row that stands for a delivered batch itself.
MARKER = "_delivered"


def table_exists(spark: SparkSession, path: str) -> bool:
    """False when nothing is stored at ``path``; any other trouble in reading it is raised."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return False
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty typed table at ``path`` unless one exists; an existing table is kept.

    Returns True when the table was created.
    """
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


def append(df: DataFrame, path: str, name: str = "append") -> int:
    """Append ``df`` to the table at ``path``; returns the rows written."""
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get.get("rows", 0))


VERSIONS = "number long, folder string, buckets int"


def current_version(spark: SparkSession, path: str) -> Row | None:
    """The version of a replaceable table that readers see: number, folder and buckets."""
    log_path = f"{path}/versions"
    if not table_exists(spark, log_path):
        return None
    return spark.read.schema(VERSIONS).parquet(log_path).orderBy(F.desc("number"), "folder").first()


def new_version(path: str) -> str:
    """A folder for the next version, which no reader sees before :func:`switch_to`."""
    return f"{path}/data/{uuid.uuid4().hex}"


def switch_to(spark: SparkSession, path: str, folder: str, buckets: int = 1) -> None:
    """Make the finished version in ``folder`` the one that readers see, by adding one small file."""
    current = current_version(spark, path)
    row = (current.number + 1 if current else 1, folder.rsplit("/", 1)[1], buckets)
    spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def replace(df: DataFrame, path: str, name: str = "replace") -> int:
    """Replace the table at ``path`` with ``df``; returns the rows written.

    The rows go to a new folder, and readers are switched over once it is complete: a
    failure at any point leaves the old or the new table whole, and ``df`` may read the
    table it replaces.  Read it with :func:`read_current`.  Earlier versions stay under
    ``data``, as readers may still use them, until you delete them.
    """
    obs, folder = Observation(name), new_version(path)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
    switch_to(df.sparkSession, path, folder)
    return int(obs.get.get("rows", 0))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table that :func:`replace` writes."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(f"{path}/data/{version.folder}")


def load_batches(df: DataFrame, path: str, delivered: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Write rows laid out by ``batch_col``, replacing every batch that ``delivered`` lists.

    Dynamic partition overwrite: loading a batch again replaces its folder, so a reload
    never adds rows.  Each delivered batch gets a marker row, which :func:`read_batches`
    leaves out, so a batch that has no rows any more is emptied.  Spark deals out the rows
    by their measured size: many tasks share a very large batch, and one task writes many
    small ones.  Returns rows written per delivered batch, read back from the table.
    """
    batches = delivered.select(batch_col).distinct()
    marked = df.withColumn(MARKER, F.lit(False)).unionByName(batches.withColumn(MARKER, F.lit(True)), allowMissingColumns=True)
    (
        marked.hint("rebalance", batch_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .parquet(path)
    )
    written = df.sparkSession.read.schema(marked.schema).parquet(path).join(batches, batch_col, "left_semi")
    return written.groupBy(batch_col).agg(F.count_if(~F.col(MARKER)).alias("rows"))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that :func:`load_batches` wrote."""
    return spark.read.schema(f"{schema}, {MARKER} boolean").parquet(path).where(~F.col(MARKER)).drop(MARKER)


def write_partitioned(df: DataFrame, path: str, key: str) -> None:
    """One folder per ``key`` value (null in its own folder).

    Spark deals out the rows by their measured size, so that many tasks share a hot value.
    """
    df.hint("rebalance", key).write.mode("overwrite").partitionBy(key).parquet(path)


def write_dataset(df: DataFrame, uri: str, fmt: str = "parquet", mode: str = "overwrite", **options) -> None:
    """Publish ``df`` under ``uri`` (``s3a://bucket/key``, ``hdfs://…`` or ``file://…``)."""
    df.write.format(fmt).mode(mode).options(**options).save(uri)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", batchsize: int = 1000, **props) -> None:
    """Write ``df`` to a SQL warehouse table through JDBC, ``batchsize`` rows per insert batch."""
    options = {"batchsize": str(batchsize), "truncate": "true", **props}
    df.write.mode(mode).jdbc(url, table, properties=options)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    **props,
) -> DataFrame:
    """Read a warehouse table in ``partitions`` parallel ranges of ``column``."""
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=props
    )


def bulk_actions(df: DataFrame, index: str, columns: Sequence[str] | None = None, id_col: str | None = None) -> DataFrame:
    """Index actions for each row: ``action`` and ``source`` JSON lines.

    ``source`` keeps field order, writes nulls as ``null`` and escapes strings as JSON
    (non-ASCII stays UTF-8).  No document id is sent unless ``id_col`` is given.
    """
    columns = list(columns or df.columns)
    meta = F.struct(F.lit(index).alias("_index"))
    if id_col is not None:
        meta = F.struct(F.lit(index).alias("_index"), F.col(id_col).cast("string").alias("_id"))
    action = F.to_json(F.struct(meta.alias("index")))
    source = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return df.select(action.alias("action"), source.alias("source"))


def export_bulk(actions: DataFrame, path: str, chunk_size: int = 1000) -> None:
    """Write bulk NDJSON text files: per document its action line then its source line,
    at most ``chunk_size`` documents per file."""
    lines = actions.select(F.concat_ws("\n", "action", "source").alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", chunk_size).text(path)


def read_bulk(spark: SparkSession, path: str) -> DataFrame:
    """Read bulk NDJSON files back as (action, source) rows.

    Each file is read whole (it holds at most the chunk size of documents) and its lines
    are paired in order, so pairing never depends on how lines are split into tasks.
    """
    files = spark.read.text(path, wholetext=True)
    lines = F.filter(F.split(F.col("value"), "\n"), lambda x: x != "")
    # Even lines are actions, odd lines their sources; each file is split a fixed number of times.
    actions = F.filter(lines, lambda x, i: i % 2 == 0)
    sources = F.filter(lines, lambda x, i: i % 2 == 1)
    pairs = F.arrays_zip(actions.alias("action"), sources.alias("source"))
    return files.select(F.explode(pairs).alias("d")).where(F.col("d.source").isNotNull()).select("d.action", "d.source")
