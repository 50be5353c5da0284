"""Loads of logs and fact files, payer histories and stream scoring on small made-up rows."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from facetflow.operators.quality import CheckFailed
from facetflow.operators.timeseries import hourly_series
from facetflow.plans.delivery import load_gated
from facetflow.plans.log_store import add_logs
from facetflow.plans.payment_history import with_first_use, with_history
from facetflow.session import workspace
from facetflow.streaming.runner import table_stream
from facetflow.streaming.scoring import run_scoring, train_on_past
from oracle import data_dir

DAY = datetime(2024, 3, 5, tzinfo=timezone.utc)


def at(hours: float) -> datetime:
    return DAY + timedelta(hours=hours)


LOGS = "host string, service string, ts timestamp, received_at timestamp, level string, message string, latency_ms double, trace_id string"


def test_logs_are_stored_once_in_any_order_of_loads(spark):
    rows = [
        ("h1", "api", at(1), at(1), "WARNING", "a=1 b==x 2c=3 d= a=2\tlong\ne_1=y z", 1.5, None),
        ("h1", "api", at(1), at(1), "warn", "a=1 b==x 2c=3 d= a=2\tlong\ne_1=y z", 1.5, None),
        ("h2", "api", None, at(30), None, "plain", None, "t"),
        ("h3", "db", at(-2), at(40), "err", "", None, None),
    ]
    once, parts = workspace(spark, "logs-test"), workspace(spark, "logs-test")
    added = add_logs(spark, spark.createDataFrame(rows + rows[:2], LOGS), once)
    assert {r["index"]: r["records"] for r in added.collect()} == {"logs-2024.03.05": 2, "logs-2024.03.06": 1, "logs-2024.03.04": 1}
    for part in (rows[2:], rows[:1], rows[:3], rows):
        added = add_logs(spark, spark.createDataFrame(part, LOGS), parts)
    assert added.count() == 0
    stored = [sorted(map(repr, spark.read.parquet(store).drop("load").collect())) for store in (once, parts)]
    assert stored[0] == stored[1] and len(stored[0]) == 4
    fields = spark.read.parquet(once).where("level = 'warn'").first()["fields"]
    assert [tuple(f) for f in fields] == [("a", "1"), ("b", "=x"), ("a", "2"), ("e_1", "y z")]


LINES = "file_name string, line_no int, state string, color string, count_raw string"


def test_files_with_too_many_bad_lines_are_held(spark):
    codes = spark.createDataFrame([("CA",)], "code string")
    edge = [("edge", i, "CA" if i else "ca", "Red", "5") for i in range(20)]  # exactly 5% bad
    over = [("over", i, "CA", None, "5" if i else "x") for i in range(19)]
    target = workspace(spark, "gated-test")
    files = {r.file_name: r for r in load_gated(spark, spark.createDataFrame(edge + over + edge, LINES), codes, target).collect()}
    assert (files["edge"].held, files["edge"].lines, files["edge"].bad_states, files["edge"].loaded_lines) == (False, 20, 1, 19)
    assert (files["over"].held, files["over"].bad_counts, files["over"].loaded_lines) == (True, 1, 0)
    assert spark.read.parquet(f"{target}/facts").count() == 19
    assert [r.reasons for r in spark.read.parquet(f"{target}/rejects").collect()] == [["state: not a known code"]]
    assert spark.read.parquet(f"{target}/quarantine").count() == 19
    with pytest.raises(CheckFailed):
        load_gated(spark, spark.createDataFrame(over, LINES), codes, workspace(spark, "gated-test"))


def test_payer_history_matches_a_plain_count(spark):
    times = [0, 0, 0.5, 1, 23.5, 24, 24, 24.25, 24.5, 25, 47.999, 48.5, 90, 114, 114.0001]
    rows = [(i, i % 2 if i > 9 else 1, at(t), None if i == 3 else 10.0 * i - 20, "declined" if i % 3 else "ok", "m" if i % 4 else None) for i, t in enumerate(times)]
    payments = spark.createDataFrame(rows, "txn_id long, user_id long, received_at timestamp, amount double, status string, merchant string")
    got = {r.txn_id: r for r in with_first_use(with_history(payments), "merchant", "new_merchant").collect()}
    assert len(got) == len(rows)
    for txn, user, when, _, _, merchant in rows:
        past = [r for r in rows if r[1] == user and r[2] < when]
        day = [r for r in past if when - r[2] <= timedelta(hours=24)]
        spends = [r[3] for r in past if r[3] and r[3] > 0]
        row = got[txn]
        assert (row.prior_payments, row.prior_declined, row.payments_24h) == (len(past), sum(r[4] == "declined" for r in past), len(day))
        assert row.prior_mean_spend == (pytest.approx(sum(spends) / len(spends)) if spends else None)
        recent = [r[3] for r in day if r[3] and r[3] > 0]
        assert row.spend_24h == (pytest.approx(sum(recent)) if recent else None)
        assert row.seconds_since_last == (pytest.approx((when - max(r[2] for r in past)).total_seconds()) if past else None)
        assert row.new_merchant == (None if merchant is None else all(r[5] != merchant for r in past))


def test_only_short_gaps_are_filled(spark):
    rows = [(1, at(0.2), 10.0), (1, at(0.8), 20.0), (1, at(3), 30.0), (1, at(28), 5.0), (2, at(1), 1.0), (2, None, 1.0), (2, at(2), None)]
    series = hourly_series(spark.createDataFrame(rows, "id long, ts timestamp, t double"), "id", "ts", "t").orderBy("id", "hour")
    got = [(r.id, r.readings, r.mean_temp, r.filled) for r in series.collect()]
    assert got == [(1, 2, 15.0, False), (1, 0, 20.0, True), (1, 0, 25.0, True), (1, 1, 30.0, False), (1, 1, 5.0, False), (2, 1, 1.0, False)]


def test_scores_do_not_depend_on_micro_batches_or_restarts(spark):
    payments = spark.read.parquet(f"{data_dir('sf0.001')}/payments.parquet")
    since = F.lit(datetime(2024, 3, 16, tzinfo=timezone.utc))
    work = workspace(spark, "scoring-test")
    train_on_past(payments.where(F.col("received_at") < since), f"{work}/trained")
    later = payments.where(F.col("received_at") >= since)
    later.coalesce(1).write.parquet(f"{work}/whole")
    middle = F.lit(datetime(2024, 3, 23, tzinfo=timezone.utc))
    later.where(F.col("received_at") < middle).coalesce(1).write.parquet(f"{work}/parts")
    whole = run_scoring(spark, table_stream(spark, f"{work}/whole", payments.schema), f"{work}/trained", f"{work}/a")
    run_scoring(spark, table_stream(spark, f"{work}/parts", payments.schema), f"{work}/trained", f"{work}/b")
    later.where(F.col("received_at") >= middle).coalesce(1).write.mode("append").parquet(f"{work}/parts")
    parts = run_scoring(spark, table_stream(spark, f"{work}/parts", payments.schema), f"{work}/trained", f"{work}/b")
    rows = [sorted((r.txn_id, r.user_id, round(r.probability, 9), r.alert) for r in scored.collect()) for scored in (whole, parts)]
    first = payments.groupBy("txn_id").agg(F.min("received_at").alias("at")).where(F.col("at") >= since).count()
    assert rows[0] == rows[1] and len(rows[0]) == first
    assert spark.read.parquet(f"{work}/b/alerts").count() == sum(r[3] for r in rows[1])
