"""The audits of sources and filters against plain Python, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetflow.llm import filter_audit, source_audit

TERM, WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"
#: Columns that have the names operators use for their own.
CLASHING = ["hash", "words", "part", "failed", "first_id", "term", "n", "total", "share", "kept", "quality"]


def corpus():
    draw = random.Random(8)
    known = ["Alpha", "beta", "GAMMA", "été", "你好", "x", "delta9eta", "it's", "ÉTÉ", "omega"]
    rows = []
    for i in range(240):
        text = " ".join(draw.choices(known, weights=[draw.random() for _ in known], k=draw.randint(0, 400)))
        rows.append((i, text + draw.choice(["", "", "#", " ABC", "\n"]), draw.choice(["aa", "bb", None]), draw.choice(["s1", "s2", "s3", None])))
    rows += [(300 + i, rows[7 * i][1], "aa", "s1") for i in range(12)]
    rows += [(400, None, None, None), (401, "", "", "s9"), (402, "12 34", "cc", "s1"), (403, "many " * 30_000, "aa", "s1"), (None, "#", "bb", "s2"), (None, "#", "bb", "s2")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5).withColumns({c: F.lit("other") for c in CLASHING})


def divergence(rows, least):
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text)
    found = [(lang or "", source or "", TERM.findall(lower(text or ""))) for _, text, lang, source in rows]
    spread, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, own in found:
        spread[lang].update(set(own))
        counts[lang, source].update(own)
    want = set()
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in spread[lang].items() if n >= least]
        sources = sorted(source for name, source in counts if name == lang)

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, common = {s: shares(counts[lang, s]) for s in sources}, shares(sum((counts[lang, s] for s in sources), Counter()))
        for source in sources:
            pairs = [(-sum(abs(own[source][t] - own[other][t]) for t in kept), other.encode()) for other in sources if other != source]
            above = [(common[t] - own[source][t], t.encode()) for t in kept if counts[lang, source][t] and own[source][t] > common[t]]
            for part, items, most in (("pair", pairs, None), ("term", above, 50)):
                want |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(items)[:most], 1)}
    return want


@pytest.mark.parametrize("limit", [source_audit.SENT_BYTES, 70, 0])
def test_source_divergence(docs, limit):
    """The same rows whether all, some or none of the terms are sent to every task."""
    got = source_audit.source_divergence(docs, least=30, limit=limit).collect()
    assert {tuple(r) for r in got} == divergence(corpus(), 30) and len(got) == len(set(got))


def test_source_divergence_of_nothing(docs):
    assert source_audit.source_divergence(docs.where("false")).count() == 0
    assert {r.value for r in source_audit.source_divergence(docs, least=10_000).collect()} == {0}


def test_shares_stay_exact_for_huge_counts(spark):
    n, total, kept = 3 * 10**12 + 1, 7 * 10**13 + 3, 10**8
    row = spark.createDataFrame([(n, total, kept)], "n long, total long, kept long").select(source_audit.share("n", "total", "kept")).first()
    assert row[0] == 1 + 10**9 * (n + 5) // (total + 5 * kept)


@pytest.mark.parametrize("count", [0, 1, 63, 5000])
def test_perfect_hash_fills_its_slots(count):
    keys = [b"k%d" % i for i in range(count)]
    table = source_audit.PerfectHash(source_audit.hashed(keys))
    assert sorted(table.slots(source_audit.hashed(keys)).tolist()) == list(range(count))


def test_shards_know_their_own_terms():
    import pyarrow as pa

    shard, asked = source_audit.Shard.of([b"a", b"bb", b"ccc"]), [b"bb", b"zz", b"a", b"cc"]
    found = shard.find(pa.array(asked, pa.binary()), source_audit.hashed(asked)).tolist()
    assert found[1] == found[3] == -1 and [shard.keys[found[i]].as_py() for i in (0, 2)] == [b"bb", b"a"]


def interactions(rows, labels):
    failed = {}
    for row, (doc_id, text, lang, _) in enumerate(rows):
        text, words = text or "", WORD.findall(text or "")
        fails = {"A"} if len(words) < 200 else set()
        fails |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        fails |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text) else set()
        fails |= {"D"} if set(text) & set("#$%&*|") else set()
        if doc_id is not None and any(other is not None and other < doc_id and (same or "") == text for other, same, *_ in rows):
            fails.add("E")
        failed[row] = (doc_id, lang or "", fails)
    want = {}
    for part in {lang for _, lang, _ in failed.values()}:
        own, shapley = [(i, f) for i, lang, f in failed.values() if lang == part], Counter()
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                here = [i for i, f in own if letter in f and not f & set(order[: step - 1])]
                kept = sum(not f & set(order[:step]) for _, f in own)
                late = sum(letter in f and bool(f & set(order[: step - 1])) for _, f in own)
                shapley[letter] += len(here)
                want[part, order, step] = [kept, len(here), late, sum(f == {letter} for _, f in own), sum(labels.get(i, (0, 0))[0] == 1 for i in here), sum(labels.get(i, (0, 0))[1] == 1 for i in here)]
        for (name, order, step), counts in want.items():
            if name == part:
                counts.append(shapley[order[step - 1]])
    return {key: tuple(counts) for key, counts in want.items()}


def test_filter_interactions(spark, docs):
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 420, 3)}
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(docs, table).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == interactions(corpus(), labels)
    assert len(got) == 600 * len({r.part for r in got})
    assert filter_audit.filter_interactions(docs.where("false"), table).count() == 0


def test_documents_in_several_rows_fail_what_any_row_fails(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = spark.createDataFrame([(1, long, "aa", "s"), (1, long + " #", "aa", "s"), (2, long, "aa", "s"), (2, long, "aa", "s")], SCHEMA)
    assert {(r.doc_id, r.failed) for r in filter_audit.failed_filters(rows).collect()} == {(1, 8), (2, 16)}
