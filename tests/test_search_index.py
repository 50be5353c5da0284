"""A stored term index against a search through all documents."""

import math
import random

import pytest
from pyspark.sql import functions as F

from facetflow.operators.search import search
from facetflow.operators.search_index import add_files, search_index

SCHEMA = "source_file string, line_no int, text string"
QUERIES = ["red candy", "Late, LATE delivery", "absent", ""]


def documents(seed, name, count):
    draw = random.Random(seed)
    known = ["red", "Candy", "late", "delivery", "é", "box", "the", "the"]
    return [(name, i, " ".join(draw.choices(known, k=draw.randint(0, 30)))) for i in range(count)] + [(name, 1000, None)]


def check(spark, index, rows):
    found = search_index(spark, index, QUERIES, size=7).collect()
    for query in QUERIES:
        got = sorted((r for r in found if r.query == query), key=lambda r: r.rank)
        docs = spark.createDataFrame(rows, SCHEMA)
        want = search(docs, "text", query, 10_000, [F.asc("source_file"), F.asc("line_no")]).orderBy("rank").collect()
        assert [(r.rank, r.source_file, r.line_no) for r in got] == [(r["rank"], r.source_file, r.line_no) for r in want[:7]]
        assert all(math.isclose(a.score, b.score, rel_tol=1e-9) and a.hits == len(want) for a, b in zip(got, want))


def test_files_are_added_replaced_and_emptied(spark, tmp_path):
    index, first, second, again = str(tmp_path / "index"), documents(1, "a", 60), documents(2, "b", 40), documents(3, "a", 20)
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    add_files(spark, index, frame(first))
    check(spark, index, first)
    add_files(spark, index, frame(second))
    check(spark, index, first + second)
    add_files(spark, index, frame(again))
    check(spark, index, again + second)
    add_files(spark, index, frame(again).where("false"), delivered=frame(again))
    check(spark, index, second)


def test_a_failed_load_does_not_count(spark, tmp_path):
    index, rows = str(tmp_path / "index"), documents(1, "a", 30)
    add_files(spark, index, spark.createDataFrame(rows, SCHEMA))
    broken = spark.createDataFrame(documents(2, "b", 30), SCHEMA)
    with pytest.raises(Exception, match="no luck"):
        add_files(spark, index, broken, delivered=broken.select(F.raise_error(F.lit("no luck")).cast("string").alias("source_file")))
    check(spark, index, rows)


def test_a_search_reads_only_its_terms(spark, tmp_path):
    index = str(tmp_path / "index")
    add_files(spark, index, spark.createDataFrame(documents(1, "a", 30), SCHEMA))
    plan = search_index(spark, index, ["red"])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(term,red)" in plan or "In(term, [red])" in plan
