"""Jobs over card payments (table ``payments``) for profiling, anomaly and fraud work.

A transaction may arrive more than once.  :func:`one_per_txn` keeps one row per txn_id:
the earliest received, then the greatest amount (nulls last), then the note in ascending
order (nulls first).  Payer ``500000001`` alone makes a large share of payments, so
per-user work aggregates first and joins the per-user result back (adaptive execution
splits the hot user's partition) instead of windowing over users.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetflow.operators.search import search
from facetflow.session import checkpoint_dir, workspace
from facetflow.sinks.tables import read_current, replace
from facetflow.sources.tables import read_table

log = logging.getLogger("facetflow")

PAYMENTS = "payments"


def one_per_txn(payments: DataFrame) -> DataFrame:
    """One row per txn_id, chosen by (received_at asc, amount desc nulls last, note asc nulls first),
    remaining ties by the other columns in table order."""
    order = F.struct(
        F.col("received_at"),
        F.col("amount").isNull(),
        -F.col("amount"),
        F.col("note").isNotNull(),
        F.col("note"),
        *[F.col(c) for c in payments.columns],
    )
    row = F.struct(*[F.col(c) for c in payments.columns])
    return payments.groupBy("txn_id").agg(F.min_by(row, order).alias("_p")).select("_p.*")


def payments_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_per_txn(read_table(spark, tables_dir, PAYMENTS))


def entity_profile(df: DataFrame, key: str, measure: str, ts: str) -> DataFrame:
    """Per key: rows, total, mean and largest ``measure`` and first and last ``ts``."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(measure).alias("total_amount"),
        F.avg(measure).alias("mean_amount"),
        F.max(measure).alias("max_amount"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_profile(payments_once(spark, tables_dir), "user_id", "amount", "ts")


def zscore_outliers(df: DataFrame, key: str, measure: str, z: float = 3.0) -> DataFrame:
    """Rows more than ``z`` sample standard deviations from their key's mean.

    Per-key statistics come from one grouped aggregation and are joined back; a key with
    one row (sd null) or sd 0 flags nothing.
    """
    rows = df.where(F.col(measure).isNotNull())
    stats = rows.groupBy(key).agg(F.avg(measure).alias("user_mean"), F.stddev_samp(measure).alias("user_sd"))
    scored = rows.join(stats, key).withColumn(
        "z", F.when(F.col("user_sd") > 0, (F.col(measure) - F.col("user_mean")) / F.col("user_sd"))
    )
    return scored.where(F.abs("z") > z)


def amount_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = zscore_outliers(payments_once(spark, tables_dir), "user_id", "amount")
    return out.select("txn_id", "user_id", "amount", "user_mean", "user_sd", "z")


def risk_score(df: DataFrame, key: str, rules: list[tuple[float, object]]) -> DataFrame:
    """Per key: rows and the weighted sum of rule shares (each rule a boolean column)."""
    shares = [F.avg(F.when(cond, 1.0).otherwise(0.0)).alias(f"_s{i}") for i, (_, cond) in enumerate(rules)]
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("payments"), *shares)
    risk = sum((F.lit(w) * F.col(f"_s{i}") for i, (w, _) in enumerate(rules)), F.lit(0.0))
    return agg.withColumn("risk", risk)


def user_risk(payments: DataFrame) -> DataFrame:
    """0.6 x share of declined payments + 0.4 x share of payments over 200, per user."""
    declined = F.col("status") == "declined"
    large = F.coalesce(F.col("amount") > 200, F.lit(False))
    out = risk_score(payments, "user_id", [(0.6, declined), (0.4, large)])
    return out.select("user_id", "payments", F.col("_s0").alias("declined_share"), F.col("_s1").alias("large_share"), "risk")


def user_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_risk(payments_once(spark, tables_dir))


def with_recent(df: DataFrame, key: str, ts: str, minutes: int = 10) -> DataFrame:
    """Adds recent_payments: the key's rows of the last ``minutes`` up to and with each row's time.

    Rows are dealt by key and time slot, each also to the next slot, where it only counts
    for others.  So the rows of a very active key are spread over many tasks.  A row
    without a time has none.
    """
    width = minutes * 60_000_000
    micros = F.unix_micros(ts)
    slot = F.floor(F.unix_seconds(ts) / (minutes * 60))
    dealt = df.withColumn("_at", micros).select("*", F.posexplode(F.array(slot, slot + 1)).alias("_copy", "_slot"))
    recent = Window.partitionBy(key, "_slot").orderBy("_at").rangeBetween(-width, 0)
    counted = dealt.where("_copy = 0 or _at is not null").withColumn("recent_payments", F.when(F.col("_at").isNotNull(), F.count(F.lit(1)).over(recent)).otherwise(0))
    return counted.where("_copy = 0").select(*df.columns, "recent_payments")


def fraud_alerts(payments: DataFrame) -> DataFrame:
    """Payments of an unusual amount or in quick succession, with the payer's risk."""
    unusual = zscore_outliers(payments, "user_id", "amount").select("txn_id", F.lit("amount").alias("unusual"))
    quick = F.when(F.col("recent_payments") >= 3, F.lit("velocity"))
    found = with_recent(payments.select("txn_id", "user_id", "ts", "amount"), "user_id", "ts").join(unusual, "txn_id", "left")
    found = found.withColumn("reasons", F.array_compact(F.array("unusual", quick))).where(F.size("reasons") > 0)
    return found.join(user_risk(payments).select("user_id", "risk"), "user_id", "left").select(
        "txn_id", "user_id", "ts", "amount", "recent_payments", "reasons", "risk"
    )


def payment_fraud_alerts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the fraud alerts and print how many there are for each reason."""
    table = target or f"{workspace(spark, 'payment_fraud_alerts')}/alerts"
    checkpoint_dir(spark)
    replace(fraud_alerts(payments_once(spark, tables_dir).checkpoint()), table)
    alerts = read_current(spark, table)
    for row in alerts.select(F.explode("reasons").alias("reason")).groupBy("reason").count().orderBy("reason").collect():
        print(f"{row['reason']}: {row['count']} alerts")
    return alerts


def payment_text_search(spark: SparkSession, tables_dir: str, query: str = "chargeback urgent gift", size: int = 20) -> DataFrame:
    """BM25 search over payment notes, one document per transaction with a note."""
    docs = payments_once(spark, tables_dir).where(F.col("note").isNotNull()).select("txn_id", "user_id", "amount", "note")
    checkpoint_dir(spark)
    docs = docs.checkpoint(eager=True)
    hits = search(docs, "note", query, size, [F.asc("txn_id")])
    return hits.select("rank", "txn_id", "user_id", "amount", "note", "score")


# --- reference SQL (DuckDB) --------------------------------------------------------------

# One row per txn_id: earliest received_at, then greatest amount (nulls last), then note
# ascending (nulls first).
PAYMENTS_ONCE_SQL = """
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at, amount DESC NULLS LAST, note ASC NULLS FIRST) = 1
)
"""

USER_PROFILE_SQL = PAYMENTS_ONCE_SQL + """
SELECT user_id, count(*) AS payments, sum(amount) AS total_amount, avg(amount) AS mean_amount,
       max(amount) AS max_amount, min(ts) AS first_ts, max(ts) AS last_ts
FROM p GROUP BY user_id
"""

STREAM_USER_SPEND_SQL = PAYMENTS_ONCE_SQL + """
SELECT user_id, count(*) AS payments, sum(amount) AS total_amount, max(ts) AS last_ts FROM p GROUP BY user_id
"""

USER_RISK_SCORE_SQL = PAYMENTS_ONCE_SQL + """
, s AS (
  SELECT user_id, count(*) AS payments,
         avg(CASE WHEN status = 'declined' THEN 1.0 ELSE 0.0 END) AS declined_share,
         avg(CASE WHEN amount > 200 THEN 1.0 ELSE 0.0 END) AS large_share
  FROM p GROUP BY user_id
)
SELECT user_id, payments, declined_share, large_share, 0.6 * declined_share + 0.4 * large_share AS risk FROM s
"""

AMOUNT_ZSCORE_OUTLIERS_SQL = PAYMENTS_ONCE_SQL + """
, a AS (SELECT * FROM p WHERE amount IS NOT NULL),
s AS (SELECT user_id, avg(amount) AS user_mean, stddev_samp(amount) AS user_sd FROM a GROUP BY user_id),
z AS (
  SELECT a.txn_id, a.user_id, a.amount, s.user_mean, s.user_sd,
         CASE WHEN s.user_sd > 0 THEN (a.amount - s.user_mean) / s.user_sd END AS z
  FROM a JOIN s USING (user_id)
)
SELECT * FROM z WHERE abs(z) > 3
"""

PAYMENT_TEXT_SEARCH_SQL = PAYMENTS_ONCE_SQL + """
, docs AS (
  SELECT txn_id, user_id, amount, note,
         list_transform(regexp_extract_all(note, '[\\p{L}\\p{N}]+'), lambda t: lower(t)) AS terms
  FROM p WHERE note IS NOT NULL
), q AS (SELECT unnest(['chargeback', 'urgent', 'gift']) AS term),
stats AS (SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM docs),
tf AS (SELECT d.txn_id, len(d.terms) AS dl, q.term, len(list_filter(d.terms, lambda x: x = q.term)) AS tf FROM docs d, q),
df AS (SELECT term, count(*) FILTER (WHERE tf > 0) AS nt FROM tf GROUP BY term),
scored AS (
  SELECT tf.txn_id,
         sum(CASE WHEN tf.tf > 0 THEN ln(1 + (s.n - df.nt + 0.5) / (df.nt + 0.5)) * tf.tf * 2.2
                  / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / s.avgdl)) ELSE 0 END) AS score
  FROM tf JOIN df USING (term), stats s GROUP BY tf.txn_id
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, txn_id) AS INTEGER) AS rank, txn_id, user_id, amount, note, score
FROM scored JOIN docs USING (txn_id) WHERE score > 0 ORDER BY score DESC, txn_id LIMIT 20
"""

PAYMENT_FRAUD_ALERTS_SQL = PAYMENTS_ONCE_SQL + """
, s AS (SELECT user_id, avg(amount) AS m, stddev_samp(amount) AS sd FROM p GROUP BY user_id),
k AS (
  SELECT user_id, 0.6 * avg(CASE WHEN status = 'declined' THEN 1.0 ELSE 0.0 END) + 0.4 * avg(CASE WHEN amount > 200 THEN 1.0 ELSE 0.0 END) AS risk
  FROM p GROUP BY user_id
), r AS (
  SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(ts) RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS recent_payments FROM p
), a AS (
  SELECT r.txn_id, r.user_id, r.ts, r.amount, r.recent_payments, k.risk,
         list_filter([CASE WHEN s.sd > 0 AND abs((r.amount - s.m) / s.sd) > 3 THEN 'amount' END,
                      CASE WHEN r.recent_payments >= 3 THEN 'velocity' END], lambda x: x IS NOT NULL) AS reasons
  FROM r LEFT JOIN s USING (user_id) LEFT JOIN k USING (user_id)
)
SELECT txn_id, user_id, ts, amount, recent_payments, reasons, risk FROM a WHERE len(reasons) > 0
"""
