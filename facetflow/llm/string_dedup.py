"""Removing long byte strings that an earlier document already has.

Strings of ``length`` bytes are dealt out by their anchor: the byte group in them with the
lowest hash.  Consecutive strings with the same anchor form a run.  Anchors that only one
document has are dropped, equal runs are settled by hash, and what is left, different runs
of several documents at one anchor, is compared byte by byte in bounded groups.  The
runs of an anchor with more text than a group holds are cut again by longer anchors.
Text that repeats itself, such as a phrase written a hundred times, is compared once.

A group is sorted into a Burrows-Wheeler transform.  Its rows start as one interval, and
each backward extension by one byte splits all intervals at once, so that the boundaries
appear in order of the common prefix they end.  After ``length`` steps the expansion
stops: rows of one interval start with the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.llm.span_dedup import lowest_within
from facetflow.llm.storage import Scratch

#: Bytes of an anchor, at most, where it need not be longer.
ANCHOR = 20
#: Strings of a text that are hashed at once.
BLOCK = 1 << 16
#: Bytes that are sorted together, about.  Runs of an anchor with more are cut by longer anchors.
GROUP = 1 << 18
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xFF51AFD7ED558CCD)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class ByteHashes:
    """Hashes of any byte range of a block, modulo 2**64, from prefix sums."""

    values = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)
    powers = back = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(self.powers):  # grows to the largest block
            ByteHashes.powers, ByteHashes.back = _powers(BASE, len(data) + 1), _powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=self.sums[1:])

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * MIX
        return x ^ (x >> np.uint64(29))

    def every(self, size: int) -> np.ndarray:
        """The hashes of all ranges of ``size`` bytes."""
        return self._mixed((self.sums[size:] - self.sums[:-size]) * self.back[: len(self.sums) - size])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of bytes starts[i] to ends[i] (exclusive), wherever they stand."""
        return self._mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def runs(data: np.ndarray, ends: np.ndarray, length: int, group: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, anchor, hash, first string and number of strings of each run.

    ``data`` holds the texts one after another and ``ends`` where each ends.  Places are
    those in ``data``.  No run crosses texts.  Anchors have ``group`` bytes.
    """
    for low in range(0, len(data) - length + 1, BLOCK):
        hashes = ByteHashes(data[low : low + BLOCK + length - 1])
        anchors = lowest_within(hashes.every(group), length - group + 1)
        inside = ends[(ends > low) & (ends < low + len(anchors) + length)] - low
        breaks = np.ones(len(anchors) + length, bool)
        np.not_equal(anchors[1:], anchors[:-1], out=breaks[1 : len(anchors)])
        breaks[inside] = breaks[np.maximum(inside - length + 1, 0)] = True
        starts = np.flatnonzero(breaks[: len(anchors)])
        counts = np.diff(np.append(starts, len(anchors)))
        text = np.searchsorted(ends, starts + low, "right")
        whole = starts + low + length <= ends[text]
        text, starts, counts = text[whole], starts[whole], counts[whole]
        yield text, anchors[starts], hashes.ranges(starts, starts + counts + length - 1) + counts.astype(np.uint64), starts + low, counts


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Hash, first string, number of strings and period of each stretch of ``data``.

    Each string of a stretch with a period equals the one that starts so many bytes before
    it.  Strings of a stretch without one (0) have no equal before them.
    """
    hashes = ByteHashes(data)
    strings = hashes.every(length)
    order = np.argsort(strings, kind="stable")
    again = strings[order[1:]] == strings[order[:-1]]
    periods = np.zeros(len(strings), np.int64)
    periods[order[1:][again]] = np.diff(order)[again]
    start = np.flatnonzero(np.diff(periods, prepend=-1))
    counts = np.diff(np.append(start, len(strings)))
    return hashes.ranges(start, start + counts + length - 1) + counts.astype(np.uint64), start, counts, periods[start]


def runs_once(data: np.ndarray, ends: np.ndarray, length: int, group: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Like ``runs``, and the period of each run; runs that hold their anchor again are split into stretches."""
    for text, anchor, run, start, count in runs(data, ends, length, group):
        long = count > length - group + 1
        rows = [[x[~long] for x in (text, anchor, run, start, count)] + [np.zeros((~long).sum(), np.int64)]]
        for i in np.flatnonzero(long):
            part, low, strings, period = stretches(data[start[i] : start[i] + count[i] + length - 1], length)
            rows.append([np.repeat(text[i], len(low)), np.repeat(anchor[i], len(low)), part, start[i] + low, strings, period])
        yield tuple(np.concatenate(x) for x in zip(*rows))


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, and where each value ends; nulls are empty."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    if not sizes.sum():
        return np.zeros(0, np.uint8), ends
    first = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    return np.frombuffer(column.buffers()[2], np.uint8)[first : first + ends[-1]], ends


def pieces_of(data: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column of the ``sizes[i]`` bytes from ``start[i]`` on."""
    ends = np.cumsum(sizes)
    pieces = data[np.repeat(start - ends + sizes, sizes) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.concatenate(([0], ends)).astype(np.int32)), pa.py_buffer(pieces)])


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes in order of their first ``depth`` symbols, each below 512."""
    size, reach = len(symbols), 7
    padded = np.concatenate((symbols, np.zeros(reach, np.int64)))
    key = sum(padded[i : i + size] << (9 * (reach - 1 - i)) for i in range(reach))
    while True:
        order = np.argsort(key)
        if reach >= depth:
            return order
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], np.diff(key[order]) != 0)))
        key = rank * (size + 1)
        key[: size - reach] += rank[reach:]
        reach *= 2


def equal_strings(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order, and where in it each interval of equal first ``length`` symbols starts."""
    order = suffix_order(symbols, length)
    before = symbols[order - 1]  # the Burrows-Wheeler transform
    extended = np.argsort(before.astype(np.uint16), kind="stable")
    first = before[extended]
    own = np.concatenate(([True], first[1:] != first[:-1]))
    starts = own
    for _ in range(length - 1):
        interval = np.cumsum(starts, dtype=np.int32)[extended]
        starts = own.copy()
        starts[1:] |= interval[1:] != interval[:-1]
    return order, np.flatnonzero(starts)


def repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Rows (doc_id, start, strings, period): where a document repeats strings of one with a smaller doc_id.

    A row stands for ``strings`` consecutive strings of ``length`` bytes, the first at
    byte ``start``.  With a ``period`` above 0, each of them equals the string that starts so
    many bytes before it, and is repeated only if that one is.  Strings are judged on the
    texts as given.  Null texts have none.
    """
    scratch, ids = Scratch(docs.sparkSession, "string-dedup"), docs.schema["doc_id"].dataType.simpleString()
    shortest = min(ANCHOR, length)
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, anchor, *_ in runs(*texts_of(batch.column(1)), length, shortest):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(anchor.view(np.int64))], ["doc_id", "anchor"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = texts_of(batch.column(1))
            begins = np.concatenate(([0], ends[:-1]))
            for text, anchor, run, start, count, period in runs_once(data, ends, length, shortest):
                columns = [batch.column(0).take(pa.array(text)), *(pa.array(x.view(np.int64)) for x in (anchor, run)), *(pa.array(x) for x in (start - begins[text], count, period))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchor", "run", "start", "strings", "period"])

    places = texts.mapInArrow(anchors, f"doc_id {ids}, anchor long").groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = scratch.keep(places.where("low < high").select("anchor"))
    found = texts.mapInArrow(cut, f"doc_id {ids}, anchor long, run long, start long, strings long, period long")
    found = scratch.keep(found.join(shared, "anchor", "left_semi"))

    size = F.sum(F.col("strings") + length - 1)

    def settle(found: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Runs that an earlier document has too, the different ones that share an anchor, and groups for those."""
        first = found.groupBy("anchor", "run").agg(F.min("doc_id").alias("first_id"))
        known = scratch.keep(found.join(first, ["anchor", "run"]))
        own = known.where("doc_id = first_id").drop("run", "first_id")
        shared = own.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), size.alias("bytes")).where("low < high")
        different = scratch.keep(own.join(shared.select("anchor", (F.col("bytes") > GROUP).alias("apart")), "anchor"))
        return known.where("doc_id > first_id").select("doc_id", "start", "strings"), different, (different.agg(size).first()[0] or 0) // GROUP + 1

    copies, open_runs, groups = settle(found.where("period = 0").drop("period"))
    wanted = open_runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "strings", "apart")).alias("runs"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, found in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_py(), np.uint8)
                anchor, start, count, apart = (found.values.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                part = np.where(apart, -1, anchor % groups)
                for low in range(0, len(start), BLOCK // length):
                    own = slice(low, low + BLOCK // length)
                    piece = pieces_of(data, start[own], count[own] + length - 1)
                    names = pa.array([doc_id.as_py()] * len(piece), batch.column(0).type)
                    yield pa.RecordBatch.from_arrays([pa.array(part[own]), names, pa.array(start[own]), piece], ["part", "doc_id", "start", "piece"])

    def cut_again(group: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, ends = texts_of(batch.column(2))
                begins = np.concatenate(([0], ends[:-1])) - batch.column(1).to_numpy()
                for text, anchor, run, start, count in runs(data, ends, length, group):
                    if len(text):
                        columns = [batch.column(0).take(pa.array(text)), *(pa.array(x.view(np.int64)) for x in (anchor, run)), pa.array(start - begins[text]), pa.array(count)]
                        yield pa.RecordBatch.from_arrays([*columns, pieces_of(data, start, count + length - 1)], ["doc_id", "anchor", "run", "start", "strings", "piece"])

        return cut

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        data, ends = texts_of(table.column("piece").chunk(0))
        sizes = np.diff(ends, prepend=0)
        names, doc = np.unique(table.column("doc_id").to_numpy(), return_inverse=True)
        # one more symbol ends each piece
        symbols, place = np.zeros(len(data) + len(ends), np.int64), np.arange(len(data)) + np.repeat(np.arange(len(ends)), sizes)
        symbols[place] = data.astype(np.int64) + 1
        piece = np.repeat(np.arange(len(ends)), sizes + 1)
        order, starts = equal_strings(symbols, length)
        earliest = np.empty(len(symbols), np.int64)
        earliest[order] = np.repeat(np.minimum.reduceat(doc[piece[order]], starts), np.diff(np.append(starts, len(order))))
        begin = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
        at = np.arange(len(symbols)) - begin[piece]
        repeated = np.concatenate(([False], (earliest < doc[piece]) & (at <= sizes[piece] - length), [False]))
        steps = np.diff(repeated.astype(np.int8))
        low, high = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
        return pa.table({"doc_id": table.column("doc_id").take(pa.array(piece[low])), "start": pa.array(table.column("start").to_numpy()[piece[low]] + at[low]), "strings": pa.array(high - low)})

    pieces = scratch.keep(texts.join(wanted, "doc_id").mapInArrow(read, f"part long, doc_id {ids}, start long, piece binary"))
    repeated, group = copies, shortest
    while True:
        repeated = repeated.union(pieces.where("part >= 0").groupBy("part").applyInArrow(compare, f"doc_id {ids}, start long, strings long"))
        crowded = pieces.where("part < 0").select("doc_id", "start", "piece")
        if crowded.isEmpty():
            break
        if group == length:  # the strings of a run are all equal
            same = crowded.select("doc_id", "start", (F.octet_length("piece") - length + 1).cast("long").alias("strings"), F.substring("piece", 1, length).alias("string"))
            earlier = same.groupBy("string").agg(F.min("doc_id").alias("first_id"))
            repeated = repeated.union(same.join(earlier, "string").where("doc_id > first_id").select("doc_id", "start", "strings"))
            break
        group = length - (length - group) // 3
        copies, open_runs, groups = settle(crowded.mapInArrow(cut_again(group), f"doc_id {ids}, anchor long, run long, start long, strings long, piece binary"))
        part = F.when(F.col("apart"), -1).otherwise(F.pmod("anchor", F.lit(groups)))
        repeated, pieces = repeated.union(copies), open_runs.select(part.alias("part"), "doc_id", "start", "piece")
    return repeated.withColumn("period", F.lit(0).cast("long")).union(found.where("period > 0").select("doc_id", "start", "strings", "period"))


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row (doc_id, n_bytes, n_removed, n_spans, text) for each row of ``docs``.

    ``text`` holds the UTF-8 bytes that are left without those in strings of ``length``
    bytes that a document with a smaller doc_id has too; a character may be cut.
    ``n_spans`` counts the stretches removed.  A null text counts as empty.  Rows without
    a doc_id keep all their bytes; a doc_id is expected to name one text.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    spans = repeated_strings(docs, length).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "strings", "period"))).alias("spans"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, stretches, kept = [], [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, gone = np.frombuffer(text.as_py() or b"", np.uint8), np.zeros(0, bool)
                if spans.is_valid:
                    start, count, period = (spans.values.field(i).to_numpy() for i in range(3))
                    own = period == 0
                    repeated = np.cumsum(np.bincount(start[own], minlength=len(data) + 1) - np.bincount((start + count)[own], minlength=len(data) + 1))[:-1] > 0
                    for low, strings, back in zip(start[~own], count[~own], period[~own]):
                        repeated[low : low + strings] = np.resize(repeated[low - back : low], strings)
                    seen = np.cumsum(np.concatenate((np.zeros(length, np.int64), repeated)))
                    gone = seen[length:] > seen[:-length]
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                stretches.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                kept.append(data[~gone].tobytes() if len(gone) else data.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, stretches)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "text"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.join(spans, "doc_id", "left").mapInArrow(drop, f"doc_id {ids}, n_bytes long, n_removed long, n_spans long, text binary")
