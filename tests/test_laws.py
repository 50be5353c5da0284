"""Laws and brute-force checks on the sf0.01 tables for jobs whose results are approximate
or have no reference SQL."""

import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from facetflow.plans import documents, logs, sensors
from facetflow.sources.messages import readings
from facetflow.streaming.jobs import publish_batch, run_threshold_alerts
from facetflow.streaming.runner import table_stream
from oracle import data_dir

SCALE = "sf0.01"


def test_active_devices_within_five_percent(spark):
    tables = data_dir(SCALE)
    approx = {r.day: r for r in sensors.daily_active_devices_approx(spark, tables).collect()}
    r = sensors.sensor_readings(spark, tables).where(F.col("event_ts").isNotNull())
    exact = r.groupBy(F.to_date("event_ts").alias("day")).agg(F.count_distinct("device_id").alias("n"), F.count("*").alias("c"))
    for row in exact.collect():
        got = approx[row.day]
        assert got.readings == row.c
        assert abs(got.active_devices - row.n) <= 0.05 * row.n


def test_percentiles_within_rank_tolerance(spark):
    tables = data_dir(SCALE)
    values = defaultdict(list)
    for rec in pq.read_table(f"{tables}/app_logs.parquet", columns=["service", "latency_ms"]).to_pylist():
        if rec["latency_ms"] is not None:
            values[rec["service"]].append(rec["latency_ms"])
    out = {r.service: r for r in logs.log_latency_percentiles(spark, tables).collect()}
    assert set(out) == set(values)
    for service, vals in values.items():
        vals.sort()
        n = len(vals)
        assert out[service].n == n
        for q, v in ((0.5, out[service].p50), (0.95, out[service].p95), (0.99, out[service].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def json_kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint" if -(2**63) <= v < 2**63 else "bigint_overflow"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return ("array", merge_kinds([json_kind(x) for x in v if x is not None]))
    if isinstance(v, dict):
        return ("struct", {k: [json_kind(x)] if x is not None else [] for k, x in v.items()})
    return None


def merge_kinds(kinds):
    """The mapping rule: narrowest of boolean, bigint, double, string holding every value."""
    kinds = [k for k in kinds if k is not None]
    if not kinds:
        return "string"
    if all(isinstance(k, tuple) and k[0] == "array" for k in kinds):
        return f"array<{merge_kinds([k[1] for k in kinds])}>"
    if all(isinstance(k, tuple) and k[0] == "struct" for k in kinds):
        fields = defaultdict(list)
        for k in kinds:
            for name, sub in k[1].items():
                fields[name].extend(sub)
        return "struct<" + ",".join(f"{n}:{merge_kinds(fields[n])}" for n in sorted(fields)) + ">"
    if any(isinstance(k, tuple) for k in kinds):
        return "string"
    s = set(kinds)
    if s == {"boolean"}:
        return "boolean"
    if s == {"bigint"}:
        return "bigint"
    if s <= {"bigint", "double", "bigint_overflow"} and "double" in s:
        return "double"
    return "string"


def test_infer_mapping_matches_rules(spark):
    tables = data_dir(SCALE)
    docs, per_field = Counter(), defaultdict(list)
    non_null = Counter()
    for rec in pq.read_table(f"{tables}/index_docs.parquet", columns=["body"]).to_pylist():
        try:
            d = json.loads(rec["body"])
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        for k, v in d.items():
            docs[k] += 1
            if v is not None:
                non_null[k] += 1
                per_field[k].append(json_kind(v))
    got = {r.field: r for r in documents.infer_doc_mapping(spark, tables).collect()}
    assert set(got) == set(docs)
    for k in docs:
        assert (got[k].docs, got[k].non_null) == (docs[k], non_null[k])
        if k in per_field:
            assert got[k].field_type == merge_kinds(per_field[k]), k


def test_publish_replay_replaces(spark, tmp_path):
    tables = data_dir(SCALE)
    batch = readings(sensors.topic_messages(spark, tables))
    table = str(tmp_path / "published")
    write = publish_batch(table)
    write(batch, 0)
    write(batch, 0)
    assert spark.read.parquet(table).count() == batch.count()


def test_alert_stream_equals_batch(spark, tmp_path):
    tables = data_dir(SCALE)
    from facetflow.sources.messages import MESSAGE_SCHEMA
    from facetflow.sources.tables import table_path

    stream = table_stream(spark, table_path(tables, "sensor_messages"), MESSAGE_SCHEMA)
    out = run_threshold_alerts(spark, stream, sensors.device_bands(spark, tables), str(tmp_path / "a"), str(tmp_path / "c"))
    batch = sensors.threshold_alerts(spark, tables)
    cols = sensors.ALERT_COLUMNS
    assert Counter(map(tuple, out.select(*cols).collect())) == Counter(map(tuple, batch.select(*cols).collect()))


def test_match_state_hits(spark):
    from facetflow.plans import facts

    tables = data_dir(SCALE)
    out = facts.match_state(spark, tables).collect()
    hits = facts.facts(spark, tables).where(F.col("state") == "CA").count()
    assert len(out) == min(10, hits) and all(r.state == "CA" and r.total_hits == hits for r in out)


def test_resume_reads_only_new_messages(spark, tmp_path):
    from facetflow.sources.messages import MESSAGE_SCHEMA
    from facetflow.sources.tables import table_path
    from facetflow.streaming.jobs import copy_topic

    tables = data_dir(SCALE)
    msgs = spark.read.parquet(table_path(tables, "sensor_messages"))
    topic, sink, ckpt = str(tmp_path / "topic"), str(tmp_path / "copy"), str(tmp_path / "ckpt")
    msgs.where(F.col("partition") < 3).write.parquet(topic)
    first = copy_topic(spark, table_stream(spark, topic, MESSAGE_SCHEMA), sink, ckpt).count()
    again = copy_topic(spark, table_stream(spark, topic, MESSAGE_SCHEMA), sink, ckpt).count()
    msgs.where(F.col("partition") >= 3).write.mode("append").parquet(topic)
    final = copy_topic(spark, table_stream(spark, topic, MESSAGE_SCHEMA), sink, ckpt)
    assert first == again
    key = ["topic", "partition", "offset"]
    assert final.count() == msgs.count() and final.select(*key).distinct().count() == msgs.select(*key).distinct().count()
