"""Inputs and failures that must not end a job or leave wrong rows behind."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from facetflow.functions.parsing import int32_text
from facetflow.operators.mapping import conform, infer_mapping
from facetflow.operators.merge import read_upserted, upsert
from facetflow.plans import documents, sensors
from facetflow.plans.facts import merge_state_batches
from facetflow.sinks import tables
from facetflow.sources.messages import decode_readings, decode_simple, readings
from facetflow.streaming.jobs import add_user_spend, run_user_spend
from facetflow.streaming.runner import run_available, table_stream


def test_times_out_of_range_are_null(spark):
    docs = spark.createDataFrame([('{"created_at": 99999999999999999}',), ('{"created_at": "99999999999999999"}',)], "body string")
    assert [(r.created_at, r.errors) for r in conform(docs, "body").collect()] == [(None, ["created_at"])] * 2
    message = spark.createDataFrame([("t", 0, 0, None, None, b'{"id": 1, "ts": 99999999999999999}')], "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
    assert readings(message).first().event_ts is None


def test_only_whole_json_objects_in_utf8_are_messages(spark):
    values = [b'{"id": 1}', b' {"id": 1} ', b'{"id": 1} xx', b'{"id": 1}} xx', b'{"id": 1},{"id": 2}', b'{"id": 1, "name": "\xff\xfe"}', b"7", b"", None]
    rows = [("t", 0, i, None, None, v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
    good = [True, True] + [False] * 7
    assert [not r.malformed for r in decode_simple(messages).orderBy("offset").collect()] == good
    assert [r._reason is None for r in decode_readings(messages).orderBy("offset").collect()] == good


def test_each_message_is_parsed_once(spark):
    rows = spark.createDataFrame([("t", 0, 0, None, None, b"{}")], "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
    filters = [line for line in readings(rows)._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Filter" in line]
    assert filters and not any("parse_json" in line.lower() for line in filters)


def test_counts_and_decimals(spark):
    cells = spark.createDataFrame([("12\n",), ("12",), (" 7 ",)], "c string")
    assert [r[0] for r in cells.select(int32_text(F.col("c"))).collect()] == [None, 12, 7]
    for bodies in (['{"a": 2.0}'], ['{"a": 100.0}'], ['{"a": 1}', '{"a": 2.0}']):
        assert infer_mapping(spark.createDataFrame([(b,) for b in bodies], "body string"), "body").first().field_type == "double"


def test_a_reload_without_rows_empties_its_batch(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "state string, batch_id string"
    rows = spark.createDataFrame([("CA", "a"), ("TX", "b")], schema)
    tables.load_batches(rows, path, rows)
    tables.load_batches(rows.where("false"), path, rows.where("batch_id = 'a'"))
    assert [tuple(r) for r in tables.read_batches(spark, path, schema).collect()] == [("TX", "b")]


def test_trouble_in_reading_a_table_is_raised(spark, tmp_path):
    assert not tables.table_exists(spark, str(tmp_path / "none"))
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception) as error:
        tables.table_exists(spark, str(tmp_path / "broken"))
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_a_retry_after_a_failure_counts_a_batch_once(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "totals")
    lines = spark.createDataFrame([("a.csv", 2, "CA", "Red", "5")], "file_name string, line_no int, state string, color string, count_raw string")
    with monkeypatch.context() as patch:
        patch.setattr("facetflow.plans.facts.upsert", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_state_batches(spark, lines, path)
    merge_state_batches(spark, lines, path)
    assert [tuple(r) for r in read_upserted(spark, path).collect()] == [("CA", 1, 5, 1)]


@pytest.mark.parametrize("layout", ["file", "folder", "partitioned"])
def test_streams_read_any_table_layout(spark, tmp_path, layout):
    rows, path = spark.range(100).withColumn("k", F.col("id") % 3), str(tmp_path / "rows.parquet")
    if layout == "file":
        rows.toPandas().to_parquet(path)
    elif layout == "folder":
        rows.repartition(4).write.parquet(path)
    else:
        rows.write.partitionBy("k").parquet(path)
    out = str(tmp_path / "out")
    stream = table_stream(spark, path, "id long, k long")
    run_available(stream.writeStream.format("parquet").option("path", out), str(tmp_path / "checkpoint"))
    assert sorted(tuple(r) for r in spark.read.parquet(out).select("id", "k").collect()) == [(i, i % 3) for i in range(100)]


def test_user_totals_count_a_replayed_payment_once(spark, tmp_path):
    schema = "txn_id string, user_id long, amount double, note string, ts timestamp, received_at timestamp"
    day = lambda n: datetime(2024, 1, n)
    first = [("a", 1, 5.0, None, day(1), day(1)), ("a", 1, 7.0, None, day(1), day(1)), ("b", 2, None, None, day(1), day(1)), ("d", None, 1.0, None, None, day(1))]
    second = [("a", 1, 9.0, None, day(3), day(3)), ("c", 1, 1.0, None, day(2), day(3)), ("b", 2, 4.0, "x", day(3), day(3))]
    folder, table, checkpoint = (str(tmp_path / n) for n in ("payments", "users", "checkpoint"))
    expected = {(1, 1, 7.0, day(1)), (2, 1, None, day(1)), (None, 1, 1.0, None)}, {(1, 2, 8.0, day(2)), (2, 1, None, day(1)), (None, 1, 1.0, None)}
    for rows, totals in zip((first, second), expected):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        for _ in range(2):  # a restart adds nothing
            got = run_user_spend(spark, table_stream(spark, folder, schema), table, checkpoint)
            assert {tuple(r) for r in got.select("user_id", "payments", "total_amount", "last_ts").collect()} == totals
    # the last micro-batch again, as after a failure before its commit
    add_user_spend(table)(spark.createDataFrame([("c", 1, 1.0, day(2))], "txn_id string, user_id long, amount double, ts timestamp"), 1)
    assert read_upserted(spark, table).where("user_id = 1").first().payments == 2


def test_a_failed_replacement_leaves_the_old_table(spark, tmp_path, monkeypatch):
    path, rows = str(tmp_path / "t"), lambda n: spark.range(n)
    assert tables.replace(rows(3), path) == 3
    with pytest.raises(Exception, match="no luck"):
        tables.replace(rows(1000).select(F.expr("if(id = 999, raise_error('no luck'), id)").alias("id")), path)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "switch_to", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.replace(rows(5), path)
    assert tables.read_current(spark, path).count() == 3
    old = tables.read_current(spark, path)
    tables.replace(old.where("id > 0"), path)  # made from the table itself
    assert tables.read_current(spark, path).count() == 2 and old.count() == 3


def test_buckets_are_split_as_a_table_grows(spark, tmp_path):
    path, want = str(tmp_path / "t"), {}
    for step, (low, high) in enumerate([(0, 50), (40, 300), (290, 2000), (7, 9)]):
        upsert(spark, path, spark.range(low, high).withColumn("step", F.lit(step)), ["id"], bucket_rows=200)
        want |= {i: step for i in range(low, high)}
        assert dict(map(tuple, read_upserted(spark, path).collect())) == want
        assert tables.read_current(spark, path).groupBy("_bucket").count().agg(F.max("count")).first()[0] <= 200
    before = tables.current_version(spark, path)
    upsert(spark, path, spark.range(0).withColumn("step", F.lit(9)), ["id"])
    assert tables.current_version(spark, path) == before and before.buckets > 10


@pytest.mark.parametrize("batches", [False, True])
def test_a_hot_key_is_written_by_many_tasks(spark, tmp_path, batches):
    rows = spark.range(0, 400_000, 1, 8).select("id", F.when(F.col("id") % 10 < 9, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 7)).alias("key"))
    path, size = str(tmp_path / "t"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        if batches:
            tables.load_batches(rows, path, rows, "key")
        else:
            tables.write_partitioned(rows, path, "key")
    finally:
        spark.conf.unset(size)
    files = {folder.name: len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "t").glob("key=*")}
    assert files.pop("key=hot") >= 4 and max(files.values()) <= 8
    assert spark.read.parquet(path).where("id is not null").count() == 400_000


def test_field_names_never_change_in_a_mapping(spark):
    body = '{"DOUBLE": {"DOUBLE": 1.5, "x, y: BIGINT": [true], "ARRAY": [{"VOID": null}]}, "STRING": 1}'
    got = infer_mapping(spark.createDataFrame([(body,)], "body string"), "body").collect()
    assert {r.field: r.field_type for r in got} == {"DOUBLE": "struct<ARRAY:array<struct<VOID:string>>,DOUBLE:double,`x, y: BIGINT`:array<boolean>>", "STRING": "bigint"}


def test_topic_counts_take_only_utf8_for_json(spark, tmp_path):
    values = [b'{"id": 1}', b'{"name": "\xff\xfe"}', b"text", None]
    rows = [("t", 0, i, datetime(2024, 1, 1), None, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary").write.parquet(str(tmp_path / "sensor_messages.parquet"))
    found = sensors.topic_message_counts(spark, str(tmp_path)).first()
    assert (found.messages, found.json_objects, found.other) == (4, 1, 3)


def test_conformed_documents_are_stored(spark, tmp_path):
    rows = [("a", 1, '{"state": "CA", "count": "7"}'), ("a", 2, '{"count": "x"}'), ("a", 3, "no")]
    spark.createDataFrame(rows, "source_file string, line_no int, body string").write.parquet(str(tmp_path / "index_docs.parquet"))
    assert documents.conform_six_type_docs(spark, str(tmp_path), str(tmp_path / "out")).count() == 3
    assert [(r.state, r["count"]) for r in spark.read.parquet(str(tmp_path / "out/docs")).collect()] == [("CA", 7)]
    assert {(r.line_no, *r.errors) for r in spark.read.parquet(str(tmp_path / "out/rejects")).collect()} == {(2, "count"), (3, "_json")}
