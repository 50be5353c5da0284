"""Central log store: every record once, laid out by the day it belongs to."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.functions.parsing import utc_day
from facetflow.plans.logs import SEVERITY_SQL, app_logs, severity
from facetflow.session import workspace
from facetflow.sinks.tables import table_exists

RECORD = ["host", "service", "ts", "received_at", "level", "message", "latency_ms", "trace_id"]


def named_values(message: Column) -> Column:
    """The NAME=VALUE pieces of a message in order; a message without any has an empty array."""
    pieces = F.filter(F.split(message, "[ \t\n\r]"), lambda piece: piece.rlike("(?s)^[A-Za-z][A-Za-z0-9_]*=."))
    name = lambda piece: F.substring_index(piece, "=", 1)
    value = lambda piece: F.substr(piece, F.length(name(piece)) + 2)
    found = F.transform(pieces, lambda piece: F.struct(name(piece).alias("name"), value(piece).alias("value")))
    return F.coalesce(found, F.array().cast("array<struct<name:string,value:string>>"))


def day_index(logs: DataFrame) -> Column:
    """Name of a record's index: its UTC day, or the day it was received when it has no time."""
    return F.concat(F.lit("logs-"), F.date_format(utc_day(F.coalesce(logs["ts"], logs["received_at"])), "yyyy.MM.dd"))


def add_logs(spark: SparkSession, logs: DataFrame, store: str) -> DataFrame:
    """Add the records that the store lacks; returns (index, records) for what was added.

    Records equal in every column are one record, also across loads, so sending records
    again adds nothing.  Only the days that ``logs`` touches are read.  Loads into one store
    must run one after another.
    """
    given = logs.select(day_index(logs).alias("index"), *RECORD)
    fresh = given.distinct()
    if table_exists(spark, store):
        stored = spark.read.parquet(store)
        touched = F.broadcast(given.select("index").distinct())  # one row a day
        fresh = fresh.subtract(stored.join(touched, "index", "left_semi").select(*given.columns))
    load = uuid.uuid4().hex
    rows = fresh.select("*", severity(F.col("level")).alias("severity"), named_values(F.col("message")).alias("fields"), F.lit(load).alias("load"))
    rows.hint("rebalance", "index").write.mode("append").partitionBy("index").parquet(store)
    if not table_exists(spark, store):
        return spark.createDataFrame([], "index string, records long")
    return spark.read.parquet(store).where(F.col("load") == load).groupBy("index").agg(F.count(F.lit(1)).alias("records"))


def log_daily_index_load(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the application logs into the store, print the new records per day, return the store."""
    store = store or f"{workspace(spark, 'log_daily_index_load')}/logs"
    for row in add_logs(spark, app_logs(spark, tables_dir), store).orderBy("index").collect():
        print(f"{row['index']}: {row['records']} new records")
    return spark.read.parquet(store).select(
        "index", "ts", "received_at", "host", "service", "severity", "latency_ms", "trace_id", "message", "fields"
    )


# --- reference SQL (DuckDB) --------------------------------------------------------------

LOG_DAILY_INDEX_LOAD_SQL = f"""
SELECT 'logs-' || strftime(timezone('UTC', coalesce(ts, received_at)), '%Y.%m.%d') AS index, ts, received_at, host, service,
       {SEVERITY_SQL} AS severity, latency_ms, trace_id, message,
       list_transform(list_filter(string_split_regex(message, '[ \\t\\n\\r]'), lambda p: regexp_matches(p, '^[A-Za-z][A-Za-z0-9_]*=(?s:.)')),
                      lambda p: {{'name': split_part(p, '=', 1), 'value': substr(p, strpos(p, '=') + 1)}}) AS fields
FROM (SELECT DISTINCT * FROM app_logs)
"""
