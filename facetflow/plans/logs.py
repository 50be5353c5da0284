"""Jobs over application log records (table ``app_logs``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.functions.parsing import utc_day
from facetflow.operators.rank import ranked_top_k
from facetflow.operators.search import search
from facetflow.sources.tables import read_table

LOGS = "app_logs"


def severity(level: Column) -> Column:
    """Level trimmed and upper-cased, with WARNING read as WARN and ERR as ERROR."""
    s = F.upper(F.trim(level))
    return F.when(s == "WARNING", F.lit("WARN")).when(s == "ERR", F.lit("ERROR")).otherwise(s)


def app_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOGS)


def severity_counts(logs: DataFrame) -> DataFrame:
    """Records per UTC day and severity; null days and severities are groups of their own."""
    return logs.groupBy(utc_day(F.col("ts")).alias("day"), severity(F.col("level")).alias("severity")).agg(
        F.count(F.lit(1)).alias("records")
    )


def log_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return severity_counts(app_logs(spark, tables_dir))


def log_latency_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 latency per service (Greenwald-Khanna sketches, merged per
    service; rank error at most n / ``accuracy``)."""
    logs = app_logs(spark, tables_dir).where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return logs.groupBy("service").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "service", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def service_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and UTC day: records, errors, error share and mean latency."""
    logs = app_logs(spark, tables_dir).where(F.col("ts").isNotNull())
    return (
        logs.groupBy("service", utc_day(F.col("ts")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(severity(F.col("level")) == "ERROR").alias("errors"),
            F.avg("latency_ms").alias("mean_latency"),
        )
        .select("service", "day", "records", "errors", (F.col("errors") / F.col("records")).alias("error_share"),
                "mean_latency")
    )


def find_errors(logs: DataFrame, since: datetime, until: datetime, pattern: str | None = None, size: int = 100) -> DataFrame:
    """Latest ``size`` error records with ``since <= ts < until`` whose message contains
    ``pattern`` ignoring case."""
    lvl = F.upper(F.trim(F.col("level")))
    cond = lvl.isin("ERROR", "ERR") & (F.col("ts") >= F.lit(since)) & (F.col("ts") < F.lit(until))
    if pattern:
        cond = cond & F.lower(F.col("message")).contains(pattern.lower())
    order = [F.desc("ts"), F.asc("host"), F.asc("message")]
    return ranked_top_k(logs.where(cond), order, size)


def log_error_search(
    spark: SparkSession,
    tables_dir: str,
    since: datetime = datetime(2024, 3, 10, tzinfo=timezone.utc),
    until: datetime = datetime(2024, 3, 17, tzinfo=timezone.utc),
    pattern: str = "timeout",
    size: int = 100,
) -> DataFrame:
    hits = find_errors(app_logs(spark, tables_dir), since, until, pattern, size)
    return hits.select("rank", "ts", "host", "service", "level", "message")


def log_text_search(spark: SparkSession, tables_dir: str, query: str = "gateway timeout", size: int = 20) -> DataFrame:
    """BM25 search over log messages, every record a document."""
    # Two passes (statistics, then scores) over the columnar table; copying it first would
    # cost more than reading the message column twice.
    logs = app_logs(spark, tables_dir).select("ts", "host", "service", "message")
    hits = search(logs, "message", query, size, [F.desc_nulls_last("ts"), F.asc("host"), F.asc("message")])
    return hits.select("rank", "ts", "host", "service", "message", "score")


def error_signatures(logs: DataFrame) -> DataFrame:
    """Error records grouped by the first line of their message, digits left out.

    Per signature: records, distinct services and hosts, first and last time, and the UTC
    hour with the most records (the earliest of equals).  Records without a time count in
    the first three.
    """
    line = F.split("message", "[\n\r]", 2)[0]
    errors = logs.where(severity(F.col("level")) == "ERROR").withColumn("signature", F.regexp_replace(line, "[0-9]+", "#"))
    spread = errors.groupBy("signature").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("service").alias("services"), F.count_distinct("host").alias("hosts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    seconds = F.unix_seconds("ts")
    hourly = errors.where(F.col("ts").isNotNull()).groupBy("signature", (seconds - F.pmod(seconds, F.lit(3600))).alias("hour")).count()
    peak = hourly.groupBy(F.col("signature").alias("same")).agg(F.max(F.struct("count", (-F.col("hour")).alias("before"))).alias("peak"))
    return spread.join(peak, F.col("signature").eqNullSafe(F.col("same")), "left").select(
        *spread.columns, F.timestamp_seconds(-F.col("peak.before")).alias("peak_hour"), F.col("peak.count").alias("peak_records")
    )


def log_error_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which errors occur, how widely, and when most."""
    return error_signatures(app_logs(spark, tables_dir))


# --- reference SQL (DuckDB) --------------------------------------------------------------

SEVERITY_SQL = """CASE WHEN upper(trim(level)) = 'WARNING' THEN 'WARN'
     WHEN upper(trim(level)) = 'ERR' THEN 'ERROR' ELSE upper(trim(level)) END"""

LOG_SEVERITY_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, {SEVERITY_SQL} AS severity, count(*) AS records
FROM app_logs GROUP BY 1, 2
"""

SERVICE_HEALTH_DAILY_SQL = f"""
SELECT service, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE {SEVERITY_SQL} = 'ERROR') AS errors,
       count(*) FILTER (WHERE {SEVERITY_SQL} = 'ERROR') / count(*) AS error_share,
       avg(latency_ms) AS mean_latency
FROM app_logs WHERE ts IS NOT NULL GROUP BY 1, 2
"""

LOG_ERROR_SEARCH_SQL = """
WITH m AS (
  SELECT * FROM app_logs
  WHERE upper(trim(level)) IN ('ERROR', 'ERR')
    AND ts >= TIMESTAMPTZ '2024-03-10 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-17 00:00:00+00'
    AND contains(lower(message), 'timeout')
)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, host, message) AS INTEGER) AS rank, ts, host, service, level, message
FROM m ORDER BY ts DESC, host, message LIMIT 100
"""

LOG_TEXT_SEARCH_SQL = """
WITH docs AS (
  SELECT row_number() OVER () AS rid, ts, host, service, message,
         list_transform(regexp_extract_all(message, '[\\p{L}\\p{N}]+'), lambda t: lower(t)) AS terms
  FROM app_logs
), q AS (SELECT unnest(['gateway', 'timeout']) AS term),
stats AS (SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM docs),
tf AS (SELECT d.rid, len(d.terms) AS dl, q.term, len(list_filter(d.terms, lambda x: x = q.term)) AS tf FROM docs d, q),
df AS (SELECT term, count(*) FILTER (WHERE tf > 0) AS nt FROM tf GROUP BY term),
scored AS (
  SELECT tf.rid,
         sum(CASE WHEN tf.tf > 0 THEN ln(1 + (s.n - df.nt + 0.5) / (df.nt + 0.5)) * tf.tf * 2.2
                  / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / s.avgdl)) ELSE 0 END) AS score
  FROM tf JOIN df USING (term), stats s GROUP BY tf.rid
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, ts DESC NULLS LAST, host, message) AS INTEGER) AS rank,
       ts, host, service, message, score
FROM scored JOIN docs USING (rid) WHERE score > 0
ORDER BY score DESC, ts DESC NULLS LAST, host, message LIMIT 20
"""

LOG_ERROR_SIGNATURES_SQL = f"""
WITH e AS (
  SELECT *, regexp_replace(regexp_extract(message, '^[^\\n\\r]*'), '[0-9]+', '#', 'g') AS signature, date_trunc('hour', ts) AS hour
  FROM app_logs WHERE {SEVERITY_SQL} = 'ERROR'
), s AS (
  SELECT signature, count(*) AS records, count(DISTINCT service) AS services, count(DISTINCT host) AS hosts,
         min(ts) AS first_ts, max(ts) AS last_ts FROM e GROUP BY signature
), h AS (
  SELECT signature, hour AS peak_hour, count(*) AS peak_records FROM e WHERE ts IS NOT NULL GROUP BY signature, hour
  QUALIFY row_number() OVER (PARTITION BY signature ORDER BY count(*) DESC, hour) = 1
)
SELECT s.*, h.peak_hour, h.peak_records FROM s LEFT JOIN h ON s.signature IS NOT DISTINCT FROM h.signature
"""
