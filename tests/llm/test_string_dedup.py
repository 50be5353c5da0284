"""Removal of repeated byte strings against brute force, on texts made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetflow.llm import string_dedup


def text(seed, count, letters="abcdefgh "):
    return "".join(random.Random(seed).choices(letters, k=count))


def corpus():
    draw, shared = random.Random(2), [text(i, 40 + 15 * i) for i in range(8)]
    texts = [None, "", "short", text(20, 3000), text(20, 3000), text(20, 3000) + "tail", "é" * 60, "xé" + "é" * 90, "a" * 700, "b" + "a" * 900, "ab" * 300, text(21, 49), text(21, 50), text(21, 51)]
    for i in range(120):
        parts = [draw.choice([text(100 + i * 9 + k, draw.randint(0, 200)), draw.choice(shared), draw.choice(shared)[draw.randint(0, 30) :]]) for k in range(draw.randint(1, 8))]
        texts.append("".join(parts))
    return texts


def without_repeats(texts, length):
    first, want = {}, {}
    for i, value in enumerate(texts):
        data = (value or "").encode()
        gone, strings = [False] * len(data), [data[k : k + length] for k in range(len(data) - length + 1)]
        for k, string in enumerate(strings):
            if first.setdefault(string, i) < i:
                gone[k : k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return want


@pytest.mark.parametrize("length, group", [(50, 1 << 20), (50, 4000), (9, 1 << 20)])
def test_repeated_strings_go(spark, monkeypatch, length, group):
    """Also where anchors with many texts are dealt out string by string."""
    monkeypatch.setattr(string_dedup, "GROUP", group)
    rows = spark.createDataFrame(list(enumerate(corpus())), "doc_id long, text string").repartition(4)
    rows = rows.withColumns({c: F.lit("other") for c in ("anchor", "run", "start", "strings", "spans", "part")})
    got = string_dedup.remove_repeated_strings(rows, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in got} == without_repeats(corpus(), length)
    assert len(got) == len(corpus())


def test_text_that_repeats_itself_takes_few_rows(spark, monkeypatch):
    monkeypatch.setattr(string_dedup, "GROUP", 4000)
    texts = [text(200 + i, 60 + i) + "again so " * (80 + i % 7) + text(300 + i, 70) for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert string_dedup.repeated_strings(rows).count() <= 5 * len(texts)
    got = string_dedup.remove_repeated_strings(rows).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in got} == without_repeats(texts, 50)


def test_odd_tables(spark):
    rows = spark.createDataFrame([(None, text(1, 80)), (None, text(1, 80)), (1, text(1, 80)), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in string_dedup.remove_repeated_strings(rows).collect()) == [(0, 80, 0), (0, 80, 0), (1, 80, 0), (2, 0, 0)]
    assert string_dedup.remove_repeated_strings(rows.where("false")).count() == 0


def test_blocks_of_a_long_text(monkeypatch):
    monkeypatch.setattr(string_dedup, "BLOCK", 100)
    data = np.frombuffer(text(5, 1000).encode(), np.uint8)
    found = list(string_dedup.runs(data, np.array([300, 310, 1000]), 50, 20))
    starts = np.concatenate([np.arange(s, s + n) for _, _, _, start, count in found for s, n in zip(start, count)])
    assert sorted(starts.tolist()) == [*range(251), *range(310, 951)]


@pytest.mark.parametrize("length", [1, 7, 50])
def test_intervals_hold_equal_strings(length):
    data = np.frombuffer(text(6, 4000, "ab").encode() + b"ab" * 100, np.uint8).astype(np.int64)
    order, starts = string_dedup.equal_strings(np.append(data, 0), length)
    padded = np.concatenate((data, np.zeros(length, np.int64)))
    string = lambda at: padded[at : at + length].tobytes()
    groups = [{string(at) for at in part} for part in np.split(order, starts[1:])]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == len(groups)


def test_runs_of_the_longest_anchors_hold_one_string():
    data = np.frombuffer(b"a" * 90 + text(7, 500).encode() + b"a" * 70, np.uint8)
    string, starts = lambda at: data[at : at + 50].tobytes(), []
    for _, _, _, start, count in string_dedup.runs(data, np.array([400, len(data)]), 50, 50):
        assert all(len({string(s + k) for k in range(n)}) == 1 for s, n in zip(start, count))
        starts += [s + k for s, n in zip(start, count) for k in range(n)]
    assert sorted(starts) == [*range(351), *range(400, len(data) - 49)] and len(start) < len(starts) - 50
