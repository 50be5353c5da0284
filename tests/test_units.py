"""Operator tests on small rows built here, including odd ones."""

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from facetflow.functions.text import analyze_query
from facetflow.operators.mapping import conform, infer_mapping
from facetflow.operators.search import bm25_scores, term_frequencies
from facetflow.operators.typed import accepted_facts, parse_fact_lines, rejected_lines
from facetflow.plans import sales
from facetflow.plans.facts import distinct_lines, leaderboard, merge_state_batches, state_color_totals
from facetflow.operators.merge import read_upserted
from facetflow.sinks.tables import load_batches, read_batches
from facetflow.sources.messages import decode_readings, decode_simple, to_messages

CLEAN = [("CA", "Red", "10"), ("CA", "Blue", "20"), ("CA", "Red", "30"), ("TX", "Green", "100"), ("TX", "Red", "5"),
         ("NV", "Blue", "60"), ("WA", "Yellow", "7"), ("OR", "Brown", "7"), ("AZ", "Orange", "1")]


def lines_df(spark, rows, file_name="f1.csv"):
    data = [(file_name, i + 2, s, c, n) for i, (s, c, n) in enumerate(rows)]
    return spark.createDataFrame(data, "file_name string, line_no int, state string, color string, count_raw string")


DIRTY = [("CA", "Red", "10"), (None, "Blue", "5"), ("ca", "Red", " 12 "), ("TX", "Red", None), ("TX", "Red", "abc"),
         ("TX", "Red", "12.7"), ("WA", "Red", "3000000000"), ("TX", "Red", "+7"), ("TX", "Red", "1_000"),
         ("TX", "Red", "١٢"), ("TX", "Red", "   ")]


def test_dirty_lines_split(spark):
    lines = lines_df(spark, DIRTY)
    acc = accepted_facts(lines).collect()
    rej = rejected_lines(lines).collect()
    assert len(acc) + len(rej) == len(DIRTY)
    assert sorted((r.state or "", r["count"] if r["count"] is not None else -1) for r in acc) == sorted(
        [("CA", 10), ("", 5), ("ca", 12), ("TX", -1), ("TX", 7), ("TX", -1)])
    assert sorted(r.count_raw for r in rej) == sorted(["abc", "12.7", "3000000000", "1_000", "١٢"])
    reasons = {r.count_raw: r.reason for r in rej}
    assert reasons["3000000000"] == "count: outside 32 bits"


def test_leaderboard_text(spark):
    rows = [("CA", "Red", "1234567"), ("CA", "Red", "1"), ("TX", "Blue", "1")]
    board = leaderboard(state_color_totals(accepted_facts(lines_df(spark, rows))), "state", 5).collect()
    assert board[0].total_count_text == "1,234,568" and board[0].avg_text == "617,284.00"
    assert [r.position for r in board] == [1, 2]


def test_half_even_average(spark):
    rows = [("CA", "Red", str(v)) for v in (0, 0, 0, 0, 0, 0, 0, 1)]  # mean 0.125
    board = leaderboard(state_color_totals(accepted_facts(lines_df(spark, rows))), "state", 5).collect()
    assert board[0].avg_text == "0.12"


def test_batch_reload_replaces(spark, tmp_path):
    lines = lines_df(spark, CLEAN[:4], "a.csv").unionByName(lines_df(spark, CLEAN[4:], "b.csv"))
    rows = accepted_facts(lines, keep=("file_name", "line_no")).withColumnRenamed("file_name", "batch_id")
    path = str(tmp_path / "t")
    load_batches(rows, path, rows)
    load_batches(rows.where(F.col("batch_id") == "a.csv"), path, rows.where(F.col("batch_id") == "a.csv"))
    assert read_batches(spark, path, rows.schema.simpleString()[7:-1].replace(":", " ")).count() == len(CLEAN)


def test_state_merge_applies_batch_once(spark, tmp_path):
    a = lines_df(spark, CLEAN[:4], "a.csv")
    a_twice = a.unionByName(a)
    path = str(tmp_path / "totals")
    assert merge_state_batches(spark, a_twice, path) == 1
    assert merge_state_batches(spark, a, path) == 0
    merge_state_batches(spark, lines_df(spark, CLEAN[4:], "b.csv"), path)
    got = {r.state: (r.total_records, r.total_count, r.batches) for r in read_upserted(spark, path).collect()}
    assert got["CA"] == (3, 60, 1) and got["TX"] == (2, 105, 2)


# Made-up sensor messages for the test, including malformed ones.
MESSAGES = [
    b'{"id": 1, "name": "Boiler", "temperature": 61.25, "ts": "2024-03-05T10:11:12Z"}',
    b'{"id": 2, "name": "Cellar", "temperature": "9.5", "ts": 1709633472000, "lat": 1.5, "lon": -0.5}',
    b'{"id": 3, "name": "Roof", "temperature": -3.5}',
    b'{"id": "4", "temperature": 1}',
    b'{"id": 5, "temperature": ',
    b"probe message 1 from producer",
    None,
]


def messages_df(spark):
    rows = [("t", 0, i, None, None, v) for i, v in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")


def test_decode_and_quarantine(spark):
    out = {r.offset: r for r in decode_readings(messages_df(spark)).collect()}
    assert [o for o, r in out.items() if r._reason is None] == [0, 1, 2]
    assert out[0].temperature == 61.25 and out[0].event_ts.isoformat().startswith("2024-03-05T10:11:12")
    assert out[1].temperature is None and out[1].lat == 1.5
    assert out[1].event_ts is not None and out[2].event_ts is None
    assert out[3]._reason == "id is not a JSON integer" and out[6]._reason == "null value"


def test_encode_decode_roundtrip(spark):
    simple = decode_simple(messages_df(spark)).where(~F.col("malformed"))
    again = to_messages(simple, "out", ["id", "name", "temperature"]).withColumns(
        {"partition": F.lit(0), "offset": F.monotonically_increasing_id()})
    back = decode_simple(again)
    assert Counter(map(tuple, simple.select("id", "name", "temperature").collect())) == Counter(
        map(tuple, back.select("id", "name", "temperature").collect()))


# Made-up NDJSON documents for the test.
DOCS = [
    '{"state": "CA", "description": "Late delivery", "count": 5, "avg_value": 1.5, "created_at": "2024-03-05", "is_active": true}',
    '{"state": "ca", "count": " 12 ", "avg_value": "2.5", "created_at": 1709633472000, "is_active": "false"}',
    '{"state": 7, "count": 3000000000, "avg_value": "n/a", "created_at": "2024-03-05 10:11:12", "is_active": "yes"}',
    '{"count": 1.0, "created_at": "2024-03-05T10:11:12+02:00", "is_active": 1, "tags": ["a"], "meta": {"b": 1}}',
    "[1, 2]",
    '{"state": "TX", "count": "twelve", "created_at": "yesterday"}',
]


def test_conform_six_types(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(DOCS)], "line_no int, body string")
    out = {r.line_no: r for r in conform(df, "body", keep=("line_no",)).collect()}
    assert out[0].errors == [] and out[0]["count"] == 5 and out[0].created_at.isoformat() == "2024-03-05T00:00:00"
    assert out[1].errors == [] and out[1]["count"] == 12 and out[1].avg_value == 2.5 and out[1].is_active is False
    assert out[2].errors == ["state", "count", "avg_value", "created_at", "is_active"]
    assert out[3].errors == ["count", "is_active"] and out[3].created_at.isoformat() == "2024-03-05T08:11:12"
    assert out[4].errors == ["_json"] and out[4].state is None
    assert out[5].errors == ["count", "created_at"]


def test_infer_mapping(spark):
    df = spark.createDataFrame([(d,) for d in DOCS], "body string")
    got = {r.field: (r.field_type, r.docs, r.non_null) for r in infer_mapping(df, "body").collect()}
    assert got["state"] == ("string", 4, 4)
    assert got["avg_value"][0] == "string" and got["is_active"][0] == "string"
    assert got["tags"] == ("array<string>", 1, 1) and got["meta"] == ("struct<b:bigint>", 1, 1)
    assert got["description"] == ("string", 1, 1)


def brute_bm25(docs, query, k1=1.2, b=0.75):
    import regex

    toks = [[t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", d)] for d in docs]
    n = len(toks)
    avgdl = sum(map(len, toks)) / n
    out = []
    for words in toks:
        s = 0.0
        for t in analyze_query(query):
            tf = words.count(t)
            if tf:
                df_t = sum(1 for w in toks if t in w)
                idf = math.log(1 + (n - df_t + 0.5) / (df_t + 0.5))
                s += idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(words) / avgdl))
        out.append(s)
    return out


def test_bm25_matches_brute_force(spark):
    # Made-up texts for the test, with mixed case, accents and punctuation.
    texts = ["Late delivery, late refund!", "Refund issued", "nothing here", "DELIVERY Délai délai", "", "late-late-late"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.score for r in bm25_scores(df, "text", "late delivery refund late").collect()}
    for i, s in enumerate(brute_bm25(texts, "late delivery refund late")):
        assert math.isclose(got[i], s, rel_tol=1e-12, abs_tol=1e-12)


def test_bulk_export_chunks(spark, tmp_path):
    import glob
    import json

    from facetflow.sinks.tables import bulk_actions, export_bulk, read_bulk

    rows = accepted_facts(lines_df(spark, CLEAN * 5))
    path = str(tmp_path / "bulk")
    export_bulk(bulk_actions(rows, "mm_dataset", ["state", "color", "count"]), path, chunk_size=4)
    for f in glob.glob(path + "/part-*"):
        lines = open(f, encoding="utf-8").read().splitlines()
        assert len(lines) <= 8 and len(lines) % 2 == 0
    back = read_bulk(spark, path).collect()
    assert {r.action for r in back} == {'{"index":{"_index":"mm_dataset"}}'}
    decoded = Counter((d["state"], d["color"], d["count"]) for d in (json.loads(r.source) for r in back))
    assert decoded == Counter((s, c, int(n)) for s, c, n in CLEAN * 5)


def test_term_frequencies_count_within_each_document(spark):
    """No aggregation gathers the terms of many documents in one task."""
    rows = [(1, "b A a, b B c"), (2, "a"), (3, "..."), (4, None)]
    found = term_frequencies(spark.createDataFrame(rows, "id int, text string"), ["id"], "text")
    assert sorted(map(tuple, found.collect())) == [(1, "a", 2), (1, "b", 3), (1, "c", 1), (2, "a", 1)]
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_lines_are_dealt_out_before_copies_are_sought(spark):
    lines = lines_df(spark, CLEAN)
    found = distinct_lines(lines.union(lines))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, lines.collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.rsplit("Exchange hashpartitioning", 1)[1]


def test_marks_count_distinct_values_on_every_level_of_a_cube(spark):
    rows = [(1, "a", "x", "m", 1), (1, "a", "x", "m", 1), (1, "a", "y", "n", 2), (1, None, "y", "n", 2), (2, "a", "x", None, 3), (2, "b", "x", "m", 3), (None, "a", "x", "m", 4), (3, None, None, None, 5)]
    keys, df = ["k", "l", "m"], spark.createDataFrame(rows, "v int, k string, l string, m string, n int")
    marked = sales.mark_first(df, "v", keys, "seen", "n")
    sums = [F.sum(f"seen_{level}").alias(f"seen_{level}") for level in range(8)]
    got = marked.cube(*keys).agg(F.grouping_id().alias("id"), *sums).collect()
    want = df.cube(*keys).agg(F.grouping_id().alias("id"), F.count_distinct("v").alias("n")).collect()
    assert {(r.id, r.k, r.l, r.m): r[f"seen_{r.id}"] for r in got} == {(r.id, r.k, r.l, r.m): r.n for r in want}


def test_sales_cube_spreads_only_sums_over_its_levels(spark, tmp_path, capsys):
    tables = {
        "lineitem": "l_orderkey long, l_partkey long, l_quantity double, l_extendedprice double, l_discount double", "part": "p_partkey long, p_type string",
        "orders": "o_orderkey long, o_custkey long, o_orderdate date", "customer": "c_custkey long, c_nationkey int",
        "nation": "n_nationkey int, n_regionkey int", "region": "r_regionkey int, r_name string",
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    sales.sales_cube_levels(spark, str(tmp_path)).explain()
    spread = [line for line in capsys.readouterr().out.splitlines() if "Expand" in line]
    assert spread and not any(key in line for line in spread for key in ("l_orderkey", "o_custkey"))
