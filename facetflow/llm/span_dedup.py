"""Removing long word sequences that an earlier document already has.

The corpus is treated as a De Bruijn graph whose edges are all runs of ``length`` words.
Consecutive edges that share an anchor (their lowest-hashed short word group) form a
path.  Paths are joined across documents by hash: copies of a path are settled as one,
however many edges it has.  Only where different paths meet at an anchor, the graph
branches, and the edges of each path are compared one by one, in all places where the
first document that has the path holds it.  Coordinates (document, first word, number of
edges) then mark the repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.llm.storage import Scratch

#: Words of an anchor group.
ANCHOR = 10
#: Odd multipliers of two independent rolling hashes, and of the mixing step.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
MIX = np.uint64(0xFF51AFD7ED558CCD)
#: Rows handed to Spark at once.
BATCH = 1 << 17


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


class Rolling:
    """Hashes of any word range of one text, modulo 2**64, from prefix sums."""

    def __init__(self, words: list[bytes], base: int):
        values = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)
        self.back = self._powers(pow(base, -1, 1 << 64), len(words) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * self._powers(base, len(words)), dtype=np.uint64)))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        factors = np.full(count, base, np.uint64)
        factors[:1] = 1
        return np.multiply.accumulate(factors)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of words starts[i] to ends[i] (exclusive), wherever they stand."""
        return _mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return values if reach == width else np.minimum(values[: reach - width], values[width - reach :])


def paths(words: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first edge and number of edges of each path of a text."""
    edges = len(words) - length + 1
    if edges < 1:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    rolling, group = Rolling(words, BASES[0]), min(ANCHOR, length)
    at = np.arange(len(words) - group + 1)
    anchors = lowest_within(rolling.ranges(at, at + group), length - group + 1)
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    counts = np.diff(np.append(starts, edges))
    return anchors[starts], rolling.ranges(starts, starts + counts + length - 1) + counts.astype(np.uint64), starts, counts


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def repeated_spans(docs: DataFrame, length: int = 50) -> tuple[DataFrame, DataFrame]:
    """Where documents repeat a run of ``length`` words that a smaller doc_id has.

    Returns the texts (doc_id, text), dealt out by doc_id, and rows (doc_id, spans) for
    each document with repeats; a span holds the first word and the number of
    consecutive runs.  Runs are judged on the texts as given.
    """
    scratch, ids = Scratch(docs.sparkSession, "span-dedup"), docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, names, size = [], [], 0
            for at, text in enumerate(batch.column(1)):
                found = paths((text.as_py() or b"").split(), length)
                rows.append(found)
                names.append(np.full(len(found[0]), at))
                size += len(found[0])
                if size >= BATCH or at == batch.num_rows - 1:
                    anchor, path, start, edges = map(np.concatenate, zip(*rows))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(names))), _signed(anchor), _signed(path), pa.array(start), pa.array(edges)], ["doc_id", "anchor", "path", "start", "edges"])
                    rows, names, size = [], [], 0

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = scratch.keep(texts.where("doc_id is not null").mapInArrow(cut, f"doc_id {ids}, anchor long, path long, start long, edges long"))
    source = F.min(F.struct("doc_id", "start"))
    distinct = found.groupBy("anchor", "path").agg(source.alias("source"), F.max("doc_id").alias("last_id"))
    distinct = scratch.keep(distinct)
    copied = distinct.where("last_id > source.doc_id").select("anchor", "path", F.col("source.doc_id").alias("first_id"))
    whole = found.join(copied, ["anchor", "path"]).where("doc_id > first_id").select("doc_id", "start", "edges")

    branching = distinct.groupBy("anchor").agg(F.count("*").alias("paths"), F.min("source.doc_id").alias("low"), F.max("source.doc_id").alias("high"))
    branching = branching.where("paths > 1 and low < high").select("anchor")
    branches = distinct.join(branching, "anchor").select("source.*").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                if not (starts := batch.column(2)[at]).is_valid:
                    continue
                words = (batch.column(1)[at].as_py() or b"").split()
                _, path, start, count = paths(words, length)
                # the text may hold the same path again further on
                chosen = np.isin(path, path[np.isin(start, starts.values.to_numpy())])
                start, count = start[chosen], count[chosen]
                edge = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                edge_hash, check = (Rolling(words, base).ranges(edge, edge + length) for base in BASES)
                name = batch.column(0).take(pa.array(np.full(len(edge), at)))
                yield pa.RecordBatch.from_arrays([name, _signed(edge_hash), pa.array((check >> np.uint64(33)).astype(np.int32)), pa.array(edge.astype(np.int32))], ["doc_id", "edge", "check", "start"])

    dealt = texts.repartition("doc_id")
    edges = scratch.keep(dealt.join(branches, "doc_id", "left").mapInArrow(expand, f"doc_id {ids}, edge long, check int, start int"))
    first = edges.groupBy("edge", "check").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    single = edges.join(first, ["edge", "check"]).where("doc_id > first_id").select("doc_id", F.col("start").cast("long"), F.lit(1).cast("long").alias("edges"))
    spans = whole.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges")).alias("spans"))
    return dealt, spans


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row (doc_id, n_words, n_removed, text) for each row of ``docs``.

    ``text`` is what is left without the words that repeat ``length`` or more words of a
    document with a smaller doc_id, joined by single spaces.  Words are separated by
    ASCII white space and compared as they are.  A null text counts as empty.  Rows
    without a doc_id keep all their words; a doc_id is expected to name one text.
    """
    texts, spans = repeated_spans(docs, length)
    ids = docs.schema["doc_id"].dataType.simpleString()

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                if spans.is_valid:
                    start, count = (spans.values.field(i).to_numpy() for i in (0, 1))
                    steps = np.bincount(start, minlength=len(words) + 1) - np.bincount(np.minimum(start + count + length - 1, len(words)), minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(steps[: len(words)]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return texts.join(spans, "doc_id", "left").mapInArrow(drop, f"doc_id {ids}, n_words long, n_removed long, text string")
