"""Load metrics and alerts over a pipeline run log (table ``load_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.functions.parsing import seconds_between
from facetflow.sources.tables import read_table

# Recommended alert thresholds: failed runs per pipeline, documents per second, error rate.
MAX_FAILED_RUNS = 2
MIN_THROUGHPUT = 1000.0
MAX_ERROR_RATE = 0.05


def load_kpis(runs: DataFrame) -> DataFrame:
    """Per run: documents indexed, indexing seconds, documents per second and error rate."""
    seconds = seconds_between(F.col("ended_at"), F.col("started_at"))
    throughput = F.when(seconds > 0, F.col("docs_indexed") / seconds)
    error_rate = F.when(F.col("docs_total") != 0, F.col("docs_failed") / F.col("docs_total"))
    return runs.select(
        "run_id", "pipeline", "status",
        F.col("docs_indexed").alias("documents_indexed"),
        seconds.alias("indexing_time_seconds"),
        throughput.alias("throughput"),
        error_rate.cast("double").alias("error_rate"),
    )


def alerts(kpis: DataFrame, max_failed: int = MAX_FAILED_RUNS, min_throughput: float = MIN_THROUGHPUT,
           max_error_rate: float = MAX_ERROR_RATE) -> DataFrame:
    """Per pipeline: failed, slow and high-error runs and the three alert flags."""
    agg = kpis.groupBy("pipeline").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.count_if(F.col("throughput") < min_throughput).alias("slow_runs"),
        F.count_if(F.col("error_rate") > max_error_rate).alias("high_error_runs"),
    )
    return agg.select(
        "pipeline", "runs", "failed_runs", "slow_runs", "high_error_runs",
        (F.col("failed_runs") > max_failed).alias("failure_alert"),
        (F.col("slow_runs") > 0).alias("throughput_alert"),
        (F.col("high_error_runs") > 0).alias("error_alert"),
    )


def run_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_kpis(read_table(spark, tables_dir, "load_runs"))


def run_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts(run_kpis(spark, tables_dir))


# --- reference SQL (DuckDB) --------------------------------------------------------------

RUN_KPIS_SQL = """
SELECT run_id, pipeline, status, docs_indexed AS documents_indexed,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS indexing_time_seconds,
       CASE WHEN (epoch_us(ended_at) - epoch_us(started_at)) > 0
            THEN docs_indexed / ((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) END AS throughput,
       CASE WHEN docs_total <> 0 THEN docs_failed / docs_total END AS error_rate
FROM load_runs
"""

RUN_ALERTS_SQL = "WITH k AS (" + RUN_KPIS_SQL + """)
SELECT pipeline, count(*) AS runs,
       count(*) FILTER (WHERE status = 'failed') AS failed_runs,
       count(*) FILTER (WHERE throughput < 1000) AS slow_runs,
       count(*) FILTER (WHERE error_rate > 0.05) AS high_error_runs,
       count(*) FILTER (WHERE status = 'failed') > 2 AS failure_alert,
       count(*) FILTER (WHERE throughput < 1000) > 0 AS throughput_alert,
       count(*) FILTER (WHERE error_rate > 0.05) > 0 AS error_alert
FROM k GROUP BY pipeline
"""
