"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A document's fingerprint has a bit set where over half of its word shingles' hashes
have it.  Two fingerprints within ``max_distance`` bits agree wholly on two of
``max_distance + 2`` bit fields, so every such pair meets in a bucket of equal fields.
Inside a bucket the fingerprints are stored vertically, 64 to a machine word and one
word per bit position; carry-save counters add up the differing bits of 64 pairs at a
time, and a word is abandoned as soon as all of its 64 distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.llm.components import connected_components
from facetflow.llm.storage import Scratch

SEED = 42
#: Fingerprints of one bucket that are compared in one piece; larger buckets are split
#: and every pair of parts is compared on its own.
PART = 2048
#: Query-and-word comparisons that run at once.
TILE = 1 << 16
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; 0 if it has no word."""
    words = text.lower().split() if text else []  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))[: len(words) - size + 1]
    ends = np.append(gaps, len(joined))[size - 1 :]
    digest, counts = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 255 * 256):
        spans = zip(starts[at : at + 255 * 256].tolist(), ends[at : at + 255 * 256].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[s:e], SEED) for s, e in spans]), np.uint8)
        bits = np.unpackbits(hashes).view(np.uint64).reshape(-1, 8)  # a byte for each bit; 255 rows fit its sum
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Rows (doc_id, bits): the fingerprint of each row's text as a signed long.

    A null text, like one without words, has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {ids}, bits long")


def near_matches(planes: np.ndarray, words: np.ndarray, queries: np.ndarray, closed: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the 64 fingerprints of one word of lanes.

    ``planes[w, p]`` holds bit p of the 64 fingerprints of word w.  Lanes set in
    ``closed`` do not count.  Returns the comparisons with a match and, for each, the
    matching lanes as bits.
    """
    live = np.arange(len(words))
    counters = [np.zeros(len(words), np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = closed.copy()
    for p in range(0, 64, 2):
        a = planes[words, p] ^ (np.uint64(0) - (queries >> np.uint64(p) & np.uint64(1)))
        b = planes[words, p + 1] ^ (np.uint64(0) - (queries >> np.uint64(p + 1) & np.uint64(1)))
        half = counters[0] ^ a
        carry = (counters[0] & a) | (half & b)
        counters[0] = half ^ b
        for k in range(1, len(counters)):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if p % 8 == 6:
            above, equal = np.zeros_like(over), np.full_like(over, ALL)
            for k in reversed(range(len(counters))):
                if radius >> k & 1:
                    equal &= counters[k]
                else:
                    above |= equal & counters[k]
                    equal &= ~counters[k]
            over |= above
            keep = over != ALL
            if not keep.all():
                live, words, queries, over = live[keep], words[keep], queries[keep], over[keep]
                counters = [c[keep] for c in counters]
    return live, ~over


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i]; each position's label is the smallest of its set."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (further := labels[labels])).any():
            labels = further


def bucket_links(values: np.ndarray, offsets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within ``radius`` bits inside each bucket.

    Bucket i is ``values[offsets[i]:offsets[i + 1]]``.
    """
    sizes = np.diff(offsets)
    words_of = (sizes + 63) // 64
    first_word = np.concatenate(([0], np.cumsum(words_of)))
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    rank = np.arange(len(values)) - offsets[:-1][bucket]
    member_word = first_word[bucket] + rank // 64
    lanes = np.zeros((first_word[-1], 64), np.uint64)
    lanes[member_word, rank % 64] = values
    planes = np.empty((first_word[-1], 64), np.uint64)
    for at in range(0, len(lanes), 4096):
        part = np.unpackbits(lanes[at : at + 4096].view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
        planes[at : at + 4096] = np.packbits(part.transpose(0, 2, 1), axis=2, bitorder="little").view(np.uint64)[..., 0]
    word_bucket = np.repeat(np.arange(len(sizes)), words_of)
    filled = np.clip(sizes[word_bucket] - 64 * (np.arange(len(word_bucket)) - first_word[word_bucket]), 0, 64)
    beyond = np.where(filled == 64, np.uint64(0), ALL << (filled % 64).astype(np.uint64))
    member_of = offsets[word_bucket] + 64 * (np.arange(len(word_bucket)) - first_word[word_bucket])

    labels = np.arange(len(values))
    turns = words_of[bucket] - rank // 64  # words from a member's own to its bucket's last
    done = np.concatenate(([0], np.cumsum(turns)))
    for at in range(0, int(done[-1]), TILE):
        task = np.arange(at, min(at + TILE, int(done[-1])))
        member = np.searchsorted(done, task, side="right") - 1
        word = member_word[member] + task - done[member]
        own = word == member_word[member]
        lane = (rank[member] % 64).astype(np.uint64)
        closed = beyond[word] | np.where(own, (np.uint64(2) << lane) - np.uint64(1), np.uint64(0))
        found, hits = near_matches(planes, word, values[member], closed, radius)
        if len(found):
            row, lane = np.nonzero(np.unpackbits(hits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            labels = merge_labels(labels, member[found[row]], member_of[word[found[row]]] + lane)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return values[linked], values[labels[linked]]


def fingerprint_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_distance`` bits of each other.

    ``prints`` has distinct longs in ``bits``.  Pairs inside a dense bucket are not all
    listed: a spanning forest of them is, which leaves the same components.
    """
    fields = np.array_split(np.arange(64), max_distance + 2)
    masks = [sum(1 << int(i) for f in pair for i in f) for pair in combinations(fields, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = prints.select(
        "bits", F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("key")
    )
    large = keys.groupBy("key").agg(F.ceil(F.count("*") / PART).alias("parts")).where("parts > 1")
    pieces = (
        keys.join(large, "key", "left")
        .withColumn("part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("bits"), "parts")).otherwise(F.lit(0)))
        .withColumn("other", F.explode(F.when(F.col("parts") > 1, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.lit(0).cast("long")))))
        .where("parts is null or part <> other")
        .select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "bits")
        .repartition("key", "low", "high")
        .groupBy("key", "low", "high")
        .agg(F.collect_list("bits").alias("bits"))
        .where(F.size("bits") > 1)
        .select("bits")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            offsets = column.offsets.to_numpy().astype(np.int64)
            a, b = bucket_links(values, offsets - offsets[0], max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return pieces.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for each row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits.  Documents whose fingerprints
    differ in at most ``max_distance`` bits are linked; ``component_id`` is the smallest
    doc_id that can be reached over links, the document's own included.  Null and empty
    texts have fingerprint 0 and are linked like any other.  Rows that repeat a doc_id
    are returned as often as they come; a null doc_id never names a component.  An
    empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    prints = scratch.keep(fingerprints(docs, shingle_words))
    first = scratch.keep(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    links = scratch.keep(fingerprint_links(first, max_distance).distinct())
    members = connected_components(links, scratch).withColumnRenamed("node", "bits")
    grouped = first.join(members, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest doc_id stays.

    Rows without a doc_id stay, as they can't be told apart.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
