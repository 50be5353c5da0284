"""What was known about a payer just before each payment, as features for fraud models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetflow.plans.payments import payments_once
from facetflow.session import checkpoint_dir

HOUR = 3_600_000_000  # microseconds
ALL_BEFORE = Window.unboundedPreceding


def added(*parts: Column) -> Column:
    """Sum of the parts that are not null; null if none is."""
    return F.when(F.coalesce(*parts).isNotNull(), sum((F.coalesce(p, F.lit(0)) for p in parts[1:]), F.coalesce(parts[0], F.lit(0))))


def with_history(payments: DataFrame) -> DataFrame:
    """Adds counts and sums over the payer's earlier payments, all of them and those of the last 24 hours.

    Payers with very many payments are spread by hour: totals of the hours before come from
    one row per payer and hour, and only the rest is counted among single payments.  The
    last 24 hours are 23 whole hours, the payment's own hour up to it, and the end of the
    hour 24 hours ago.  Every payment is therefore dealt to its hour and to that one a day later.
    """
    at, spent = F.unix_micros("received_at"), F.when(F.col("amount") > 0, F.col("amount"))
    hour = F.floor(F.unix_seconds("received_at") / 3600)
    base = payments.withColumns({"_at": at, "_spent": spent, "_declined": (F.col("status") == "declined").cast("long"), "_own": hour})

    hours = base.groupBy("user_id", F.col("_own").alias("_hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_declined").alias("declined"), F.sum("_spent").alias("spent"), F.count("_spent").alias("spends"), F.max("_at").alias("last"),
    )
    by_hour = Window.partitionBy("user_id").orderBy("_hour")
    before, day = by_hour.rangeBetween(ALL_BEFORE, -1), by_hour.rangeBetween(-23, -1)
    totals = hours.select(
        "user_id", "_hour", *[F.sum(c).over(before).alias(f"_h_{c}") for c in ("n", "declined", "spent", "spends")],
        F.max("last").over(before).alias("_h_last"), F.sum("n").over(day).alias("_d_n"), F.sum("spent").over(day).alias("_d_spent"),
    )

    dealt = base.select("*", F.posexplode(F.array("_own", F.col("_own") + 24)).alias("_copy", "_hour")).withColumn("_place", F.col("_at") - F.col("_own") * HOUR)
    same_hour = Window.partitionBy("user_id", "_hour")
    earlier = same_hour.orderBy("_place").rangeBetween(ALL_BEFORE, -1)
    day_ago = same_hour.orderBy(F.desc("_place")).rangeBetween(ALL_BEFORE, 0)
    own, old = (lambda c: F.when(F.col("_copy") == 0, F.col(c))), (lambda c: F.when(F.col("_copy") == 1, F.col(c)))
    counted = dealt.withColumns({
        "_n": F.count(own("_at")).over(earlier), "_declines": F.sum(own("_declined")).over(earlier), "_sum": F.sum(own("_spent")).over(earlier),
        "_spends": F.count(own("_spent")).over(earlier), "_last": F.max(own("_at")).over(earlier),
    }).withColumns({"_old_n": F.count(old("_at")).over(day_ago), "_old_sum": F.sum(old("_spent")).over(day_ago)}).where("_copy = 0")

    c = F.col
    return counted.join(totals, ["user_id", "_hour"]).select(
        *payments.columns,
        added(c("_n"), c("_h_n")).alias("prior_payments"),
        added(F.coalesce("_declines", F.lit(0)), c("_h_declined")).alias("prior_declined"),
        F.try_divide(added(c("_sum"), c("_h_spent")), added(c("_spends"), c("_h_spends"))).alias("prior_mean_spend"),
        added(c("_n"), c("_d_n"), c("_old_n")).alias("payments_24h"),
        added(c("_sum"), c("_d_spent"), c("_old_sum")).alias("spend_24h"),
        ((c("_at") - F.coalesce("_last", "_h_last")) / 1_000_000).alias("seconds_since_last"),
    )


def with_first_use(payments: DataFrame, column: str, name: str) -> DataFrame:
    """Adds whether no earlier payment of the payer has this value of ``column``; null where it is null."""
    first = payments.where(F.col(column).isNotNull()).groupBy("user_id", column).agg(F.min("received_at").alias("_first"))
    return payments.join(first, ["user_id", column], "left").withColumn(name, F.col("received_at") <= F.col("_first")).drop("_first")


def payment_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per payment with its payer's history; later payments never change it."""
    checkpoint_dir(spark)
    payments = payments_once(spark, tables_dir).select("txn_id", "user_id", "received_at", "amount", "status", "merchant", "country", "is_fraud").checkpoint()
    known = with_first_use(with_first_use(with_history(payments), "merchant", "new_merchant"), "country", "new_country")
    return known.select(
        "txn_id", "user_id", "received_at", "prior_payments", "prior_declined", "prior_mean_spend", "payments_24h", "spend_24h",
        "seconds_since_last", "new_merchant", "new_country", F.col("is_fraud").alias("label"),
    )


# --- reference SQL (DuckDB) --------------------------------------------------------------

PAYMENT_HISTORY_FEATURES_SQL = """
WITH p AS (
  SELECT *, epoch_us(received_at) AS micros, CASE WHEN amount > 0 THEN amount END AS spent FROM payments
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at, amount DESC NULLS LAST, note NULLS FIRST, user_id NULLS FIRST, ts NULLS FIRST,
    currency NULLS FIRST, merchant NULLS FIRST, channel NULLS FIRST, country NULLS FIRST, status NULLS FIRST, is_fraud NULLS FIRST) = 1
)
SELECT txn_id, user_id, received_at, count(*) OVER h AS prior_payments, count(*) FILTER (WHERE status = 'declined') OVER h AS prior_declined,
       avg(spent) OVER h AS prior_mean_spend, count(*) OVER d AS payments_24h, sum(spent) OVER d AS spend_24h,
       (micros - max(micros) OVER h) / 1000000 AS seconds_since_last,
       CASE WHEN merchant IS NOT NULL THEN micros = min(micros) OVER (PARTITION BY user_id, merchant) END AS new_merchant,
       CASE WHEN country IS NOT NULL THEN micros = min(micros) OVER (PARTITION BY user_id, country) END AS new_country, is_fraud AS label
FROM p
WINDOW h AS (PARTITION BY user_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       d AS (PARTITION BY user_id ORDER BY micros RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
"""
