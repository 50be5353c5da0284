"""Streaming forms of the batch jobs.

Each job reads its table as a stream, keeps state and progress in a checkpoint under the
session's shared work folder and, once the stream has drained, returns the result table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.operators.aggregate import totals
from facetflow.operators.merge import read_upserted, upsert
from facetflow.operators.timeseries import time_buckets
from facetflow.operators.typed import parse_fact_lines
from facetflow.plans.logs import severity_counts
from facetflow.plans.sensors import ALERT_COLUMNS, device_bands, threshold_alerts, threshold_alerts_of
from facetflow.session import checkpoint_dir, workspace
from facetflow.sources.csv import WHOLE_CELLS
from facetflow.sources.messages import MESSAGE_SCHEMA, READING_COLUMNS, readings
from facetflow.sources.tables import table_path
from facetflow.streaming.runner import run_available, table_stream, upsert_batches

log = logging.getLogger("facetflow")


def _schema(spark: SparkSession, path: str):
    return spark.read.parquet(path).schema


# --- running totals kept current per micro-batch ---------------------------------------


def state_totals_stream(lines: DataFrame) -> DataFrame:
    """Per-state totals of a stream of fact lines (same parsing and null rules as batch)."""
    return totals(parse_fact_lines(lines).where("_accepted"), "state", "count", avg=True)


def run_state_totals(spark: SparkSession, lines: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep the state totals table current: an update-mode aggregation whose changed rows
    are upserted after each micro-batch."""
    writer = state_totals_stream(lines).writeStream.outputMode("update").foreachBatch(upsert_batches(table, ["state"]))
    run_available(writer, checkpoint)
    return read_upserted(spark, table)


def stream_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = workspace(spark, "stream_state_totals")
    path = table_path(tables_dir, "mm_rows")
    lines = table_stream(spark, path, _schema(spark, path))
    out = run_state_totals(spark, lines, f"{work}/state_totals", f"{work}/checkpoint")
    return out.select("state", "total_records", "total_count", "avg_count")


def run_severity_counts(spark: SparkSession, logs: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep per-day, per-severity log counts current; no record is dropped for lateness."""
    writer = severity_counts(logs).writeStream.outputMode("update").foreachBatch(upsert_batches(table, ["day", "severity"]))
    run_available(writer, checkpoint)
    return read_upserted(spark, table)


def stream_log_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = workspace(spark, "stream_log_severity_counts")
    path = table_path(tables_dir, "app_logs")
    logs = table_stream(spark, path, _schema(spark, path))
    return run_severity_counts(spark, logs, f"{work}/counts", f"{work}/checkpoint").select("day", "severity", "records")


def new_transactions(payments: DataFrame, columns: tuple[str, ...] = ("user_id", "amount", "ts")) -> DataFrame:
    """Each transaction once, in the micro-batch that first delivers its txn_id.

    The state keeps the batch time of the first delivery; a row whose latest delivery is
    later is a replay.  Within one micro-batch the earliest received row counts, then the
    greatest amount, then the note in order, then the ``columns`` that are returned.
    """
    order = F.struct(
        "arrived", "received_at", F.col("amount").isNull(), -F.col("amount"), F.col("note").isNotNull(), "note", *columns
    )
    delivered = payments.withColumn("arrived", F.current_timestamp()).groupBy("txn_id").agg(
        F.min_by(F.struct(*columns), order).alias("p"), F.min("arrived").alias("first"), F.max("arrived").alias("latest")
    )
    return delivered.where("first = latest").select("txn_id", "p.*")


def user_spend(txns: DataFrame) -> DataFrame:
    return txns.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_amount"), F.max("ts").alias("last_ts")
    )


def add_spend(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge rule for the per-user table: add a micro-batch's totals, unless the row has them already."""
    rows = incoming.alias("i").join(existing.alias("e"), F.expr("i.user_id <=> e.user_id"), "left")
    added = {
        "payments": "coalesce(e.payments, 0) + i.payments",
        "total_amount": "coalesce(e.total_amount + i.total_amount, e.total_amount, i.total_amount)",
        "last_ts": "greatest(e.last_ts, i.last_ts)",
        "batch_id": "i.batch_id",
    }
    merged = [F.expr(f"CASE WHEN e.batch_id >= i.batch_id THEN e.{c} ELSE {total} END").alias(c) for c, total in added.items()]
    return rows.select("i.user_id", *merged, "i._bucket")


def add_user_spend(table: str) -> callable:
    """``foreachBatch`` writer: only the users of a micro-batch change, and a replayed one adds nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spent = user_spend(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        upsert(batch.sparkSession, table, spent, ["user_id"], combine=add_spend)

    return write


def run_user_spend(spark: SparkSession, payments: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep one row of totals per user current, counting each transaction once."""
    run_available(new_transactions(payments).writeStream.outputMode("update").foreachBatch(add_user_spend(table)), checkpoint)
    return read_upserted(spark, table).drop("batch_id")


def stream_user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = workspace(spark, "stream_user_spend")
    path = table_path(tables_dir, "payments")
    payments = table_stream(spark, path, _schema(spark, path))
    return run_user_spend(spark, payments, f"{work}/users", f"{work}/checkpoint")


def latest_per_device(rs: DataFrame) -> DataFrame:
    """Per device the reading with the greatest (event_ts, broker_ts, topic, partition,
    offset) and the count of readings."""
    order = F.struct("event_ts", "broker_ts", "topic", "partition", "offset")
    row = F.struct("event_ts", "temperature", "broker_ts", "topic", "partition", "offset")
    return rs.where(F.col("event_ts").isNotNull()).groupBy("device_id").agg(
        F.max_by(row, order).alias("r"), F.count(F.lit(1)).alias("readings")
    ).select("device_id", "r.*", "readings")


def keep_later(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge rule for the latest-reading table: a row changes only for a later reading."""
    e, i = existing.alias("e"), incoming.alias("i")
    j = i.join(e, "device_id", "left")
    order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in ("event_ts", "broker_ts", "topic", "partition", "offset")])
    newer = F.col("e.event_ts").isNull() | (order("i") >= order("e"))
    cols = ["event_ts", "temperature", "broker_ts", "topic", "partition", "offset"]
    return j.select(
        "device_id",
        *[F.when(newer, F.col(f"i.{c}")).otherwise(F.col(f"e.{c}")).alias(c) for c in cols],
        F.greatest(F.col("i.readings"), F.coalesce(F.col("e.readings"), F.lit(0))).alias("readings"),
        F.col("i._bucket"),
    )


def run_device_latest(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str) -> DataFrame:
    writer = (
        latest_per_device(readings(messages))
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batches(table, ["device_id"], combine=keep_later))
    )
    run_available(writer, checkpoint)
    return read_upserted(spark, table)


def sensor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, table_path(tables_dir, "sensor_messages"), MESSAGE_SCHEMA)


def device_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = workspace(spark, "device_latest_upsert")
    out = run_device_latest(spark, sensor_stream(spark, tables_dir), f"{work}/latest", f"{work}/checkpoint")
    return out.select("device_id", "event_ts", "temperature", "broker_ts", "topic", "partition", "offset", "readings")


# --- exactly-once copies and replay-safe publishing ----------------------------------------


def copy_topic(spark: SparkSession, messages: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Copy messages into a file table; a restart resumes after the last committed batch and
    the file sink's commit log keeps every message exactly once."""
    writer = messages.select("topic", "partition", "offset", "key", "value").writeStream.format("parquet").option("path", sink)
    run_available(writer, checkpoint)
    return spark.read.parquet(sink)


def sensor_stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a table, then restart from the checkpoint (adds nothing)."""
    work = workspace(spark, "sensor_stream_resume")
    for _ in range(2):
        out = copy_topic(spark, sensor_stream(spark, tables_dir), f"{work}/copy", f"{work}/checkpoint")
    return out


PUBLISH_COLUMNS = ["topic", "partition", "offset", "device_id", "temperature", "event_ts"]


def publish_batch(table: str) -> callable:
    """``foreachBatch`` writer: each micro-batch goes under its batch id, replacing any earlier
    write of that id (dynamic partition overwrite), so a replay never repeats rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(*PUBLISH_COLUMNS)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table)
        )

    return write


def run_publish(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str) -> DataFrame:
    writer = readings(messages).writeStream.foreachBatch(publish_batch(table))
    run_available(writer, checkpoint)
    return spark.read.parquet(table).withColumn("batch_id", F.col("batch_id").cast("bigint"))


def stream_batch_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = workspace(spark, "stream_batch_publish")
    out = run_publish(spark, sensor_stream(spark, tables_dir), f"{work}/published", f"{work}/checkpoint")
    return out.select(*PUBLISH_COLUMNS, "batch_id")


# --- event-time windows with a watermark ---------------------------------------------------


def daily_windows_stream(rs: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Per device and UTC day: count, mean, max; windows are emitted once the watermark
    (greatest event time seen minus ``delay``) passes their end, later readings dropped."""
    return time_buckets(rs.withWatermark("event_ts", delay), "device_id", "event_ts", "temperature", "1 day")


def run_daily_windows(spark: SparkSession, messages: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    writer = daily_windows_stream(readings(messages)).writeStream.outputMode("append").format("parquet").option("path", sink)
    run_available(writer, checkpoint)
    return spark.read.parquet(sink)


def sensor_stream_daily_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = workspace(spark, "sensor_stream_daily_windows")
    return run_daily_windows(spark, sensor_stream(spark, tables_dir), f"{work}/windows", f"{work}/checkpoint")


def run_threshold_alerts(spark: SparkSession, messages: DataFrame, bands: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append alerts as readings arrive (a stream-static join to the device bands)."""
    writer = threshold_alerts_of(readings(messages), bands).writeStream.format("parquet").option("path", sink)
    run_available(writer, checkpoint)
    return spark.read.parquet(sink)


def threshold_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append alerts while readings stream in; the drained table has to equal the batch result."""
    work = workspace(spark, "threshold_alerts_stream")
    messages, bands = sensor_stream(spark, tables_dir), device_bands(spark, tables_dir)
    out = run_threshold_alerts(spark, messages, bands, f"{work}/alerts", f"{work}/checkpoint")
    batch = threshold_alerts(spark, tables_dir)
    counts = F.sum("n").alias("n"), F.sum(F.abs("n")).alias("rows")
    signed = out.select(*ALERT_COLUMNS, F.lit(1).alias("n")).union(batch.select(*ALERT_COLUMNS, F.lit(-1).alias("n")))
    if differing := signed.groupBy(*ALERT_COLUMNS).agg(*counts).where("n <> 0").count():
        raise RuntimeError(f"{differing} alerts differ between the stream and the batch result")
    return out


# --- a folder of arriving CSV files ---------------------------------------------------------

#: A file whose header differs from the expected one fails instead of swapping columns.
CSV_OPTIONS = {**WHOLE_CELLS, "enforceSchema": "false"}


def csv_folder_stream(spark: SparkSession, folder: str, file_partition: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fact CSV files arriving in ``folder`` as a stream of lines (file, state, color, count_raw).

    ``file`` is the file's name, or the value of folder partition ``file_partition`` when
    each delivered file is stored as a folder of parts.  Cells are kept exactly, line breaks
    in quotes included; one task reads a whole file.
    """
    schema = "State string, Color string, Count string" + (f", {file_partition} string" if file_partition else "")
    raw = table_stream(spark, folder, schema, fmt="csv", max_files_per_trigger=max_files_per_trigger, **CSV_OPTIONS)
    file_col = F.col(file_partition) if file_partition else F.col("_metadata.file_name")
    return raw.select(file_col.alias("file"), F.col("State").alias("state"), F.col("Color").alias("color"),
                      F.col("Count").alias("count_raw"))


def load_new_files(table: str, rejects: str) -> callable:
    """``foreachBatch`` loader: accepted lines to ``table`` and rejected lines (with the
    reason) to ``rejects``, each under the micro-batch id so a replay replaces, not repeats."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_fact_lines(batch).withColumn("_batch", F.lit(batch_id).cast("bigint"))
        parsed = parsed.checkpoint(eager=True)
        for path, rows in (
            (table, parsed.where("_accepted").select("file", "state", "color", "count", "_batch")),
            (rejects, parsed.where(~F.col("_accepted")).select("file", "state", "color", "count_raw",
                                                             F.col("_reject_reason").alias("reason"), "_batch")),
        ):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path)

    return write


def run_csv_folder(spark: SparkSession, lines: DataFrame, table: str, rejects: str, checkpoint: str) -> DataFrame:
    """Load every new CSV file once into the typed fact table; processed files are recorded
    in the checkpoint and never read again."""
    checkpoint_dir(spark)
    run_available(lines.writeStream.foreachBatch(load_new_files(table, rejects)), checkpoint)
    return spark.read.schema("file string, state string, color string, count int, _batch bigint").parquet(table).drop("_batch")
