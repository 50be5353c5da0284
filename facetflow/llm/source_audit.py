"""How the words of each source differ from those of the other sources in its language.

A first pass counts in how many documents each term occurs and keeps the frequent ones.
Minimal perfect hashes, built in shards and sent to every task, give each kept term a
slot, and a second pass counts occurrences in one dense array per language and source.
The stored keys tell terms that were not kept from those that were.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetflow.llm.storage import Scratch

#: Terms are runs of ASCII letters and of all characters beyond ASCII; A-Z are lower-cased.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Most bytes of terms that are sent to every task; rarer terms are counted by a shuffle.
SENT_BYTES = 32_000_000
#: Terms of a shard, about.
SHARD = 50_000
#: Counts that a task holds before it hands them on.
HELD = 1 << 22
#: Cells of a table of shares that is compared at once.
CELLS = 1 << 22
#: Shares are in billionths, after this many occurrences are added to every term.
SCALE, ADDED = 1_000_000_000, 5


def terms(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string())


class PerfectHash:
    """A slot below n for each of n distinct hashes, in about 3 bits a hash.

    Each level is a bitmap twice as large as the number of hashes it gets.  A hash that
    has a place to itself stays; the others go on to the next level.  The slot is the
    number of places taken before.
    """

    def __init__(self, hashes: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        before = 0
        while len(hashes):
            blocks = len(hashes) // 32 + 1
            place = self._places(hashes, len(self.levels), blocks)
            alone = np.bincount(place, minlength=64 * blocks) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            taken = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, before + np.cumsum(taken) - taken))
            before += int(taken.sum())
            hashes = hashes[~alone[place]]

    @staticmethod
    def _places(hashes: np.ndarray, level: int, blocks: int) -> np.ndarray:
        mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(64 * blocks)).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; any slot, or -1, for hashes that it was not built of."""
        found, left = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        for level, (bits, before) in enumerate(self.levels):
            place = self._places(hashes[left], level, len(bits))
            block, bit = bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (block >> bit & np.uint64(1)).astype(bool)
            lower = block & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (before[place >> 6] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        return found


def hashed(keys: list[bytes]) -> np.ndarray:
    """The hashes that Spark's xxhash64 gives."""
    return np.fromiter((xxhash.xxh64_intdigest(key, 42) for key in keys), np.uint64, len(keys))


@dataclass
class Shard:
    """Some kept terms of a language: their perfect hash, and the terms by slot."""

    table: PerfectHash
    keys: pa.Array

    @classmethod
    def of(cls, keys: list[bytes]) -> Shard:
        """Terms whose hash another one has too are left out."""
        hashes = hashed(keys)
        _, at, count = np.unique(hashes, return_index=True, return_counts=True)
        at = at[count == 1]
        table = PerfectHash(hashes[at])
        return cls(table, pa.array(keys, pa.binary()).take(pa.array(at[np.argsort(table.slots(hashes[at]))])))

    def find(self, keys: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 unless the very same key is stored there."""
        slots = self.table.slots(hashes)
        same = pc.equal(self.keys.take(pa.array(slots, mask=slots < 0)), keys)
        return np.where(pc.fill_null(same, False).to_numpy(zero_copy_only=False), slots, -1)


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """Rows (lang, term, docs): terms that occur in at least ``least`` documents of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), _strings(list(found)), pa.array(list(found.values()), pa.int64())], ["lang", "term", "docs"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                counts[lang].update(set(terms(text.as_py())))
            if sum(map(len, counts.values())) >= HELD // 4:
                yield from rows()
        yield from rows()

    found = docs.mapInArrow(count, "lang string, term string, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)


def shards_to_send(kept: DataFrame, limit: int) -> tuple[dict[str, dict[int, Shard]], int, bool]:
    """Shards by language and number for the most widespread terms, up to ``limit`` bytes.

    Also returns how many numbers there are and whether the shards hold all kept terms.
    """
    step = F.floor(F.log2("docs"))
    sizes = kept.groupBy(step.alias("step")).agg(F.sum(F.octet_length("term") + 16).alias("bytes"), F.count("*").alias("terms")).orderBy(F.desc("step")).collect()
    lowest, room, held = 64, limit, 0
    for row in sizes:  # one row for each power of two
        room -= row["bytes"]
        if room < 0:
            break
        lowest, held = row["step"], held + row["terms"]
    parts = held // SHARD + 1

    def build(key: tuple, table: pa.Table) -> pa.Table:
        shard = Shard.of(table.column("term").cast(pa.binary()).to_pylist())
        return pa.table({"lang": pa.array([key[0].as_py()]), "part": pa.array([key[1].as_py()], pa.int64()), "shard": pa.array([pickle.dumps(shard)], pa.binary())})

    part = F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part")
    built = kept.where(step >= lowest).select("lang", part, "term").groupBy("lang", "part").applyInArrow(build, "lang string, part long, shard binary")
    shards: defaultdict = defaultdict(dict)
    for row in built.collect():
        shards[row["lang"]][row["part"]] = pickle.loads(row["shard"])
    stored = sum(len(shard.keys) for found in shards.values() for shard in found.values())
    return dict(shards), parts, stored == sum(row["terms"] for row in sizes)


def occurrences(docs: DataFrame, kept: DataFrame, limit: int = SENT_BYTES) -> DataFrame:
    """Rows (lang, source, term, n): how often each kept term occurs in each source, zeros left out."""
    shards, parts, whole = shards_to_send(kept, limit)
    sent = docs.sparkSession.sparkContext.broadcast(shards)

    def rows(lang: str, source: str, found: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        same = lambda value: pa.array([value] * len(n), pa.string())
        return pa.RecordBatch.from_arrays([same(lang), same(source), found.cast(pa.string()), pa.array(n)], ["lang", "source", "term", "n"])

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict = {}

        def full() -> Iterator[pa.RecordBatch]:
            for (lang, source, part), counts in slots.items():
                at = np.flatnonzero(counts)
                yield rows(lang, source, sent.value[lang][part].keys.take(pa.array(at)), counts[at])
            slots.clear()

        for batch in batches:
            groups: defaultdict = defaultdict(Counter)
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                groups[lang, source].update(terms(text.as_py()))
            for (lang, source), counts in groups.items():
                keys, n, hashes = pa.array(list(counts), pa.binary()), np.fromiter(counts.values(), np.int64, len(counts)), hashed(list(counts))
                number, known = hashes.view(np.int64) % parts, np.zeros(len(n), bool)
                for part, shard in sent.value.get(lang, {}).items():
                    own = np.flatnonzero(number == part)
                    slot = shard.find(keys.take(pa.array(own)), hashes[own])
                    own, slot = own[slot >= 0], slot[slot >= 0]
                    slots.setdefault((lang, source, part), np.zeros(len(shard.keys), np.int64))[slot] += n[own]
                    known[own] = True
                if not whole:
                    yield rows(lang, source, keys.filter(pa.array(~known)), n[~known])
                if sum(map(len, slots.values())) >= HELD:
                    yield from full()
        yield from full()

    found = docs.mapInArrow(recount, "lang string, source string, term string, n long").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    return found if whole else found.join(kept, ["lang", "term"], "left_semi").select("lang", "source", "term", "n")


def share(n: str, total: str, kept: str) -> Column:
    """The smoothed share of a term in billionths; decimals keep counts of any size exact."""
    wide = "cast({} as decimal(20, 0))".format
    return F.expr(f"1 + ({wide(f'{n} + {ADDED}')} * {SCALE}) div greatest({wide(total)} + {ADDED} * {wide(kept)}, 1)")


def _distances(table: pa.Table) -> pa.Table:
    """Summed differences of all pairs of sources, over the terms of one table of shares."""
    columns = {name: table.column(name).to_numpy() for name in ("source", "term", "share")}
    absent = np.array([term is None for term in columns["term"]])
    sources, row = np.unique(columns["source"], return_inverse=True)
    found, column = np.unique(columns["term"][~absent], return_inverse=True)
    shares = np.zeros((len(sources), len(found)), np.int64)
    shares[row[absent]] = columns["share"][absent, None]
    shares[row[~absent], column] = columns["share"][~absent]
    value = np.concatenate([np.abs(shares - own).sum(axis=1) for own in shares])
    return pa.table({
        "lang": pa.array([table.column("lang")[0].as_py()] * len(value)), "source": pa.array(np.repeat(sources, len(sources)), pa.string()),
        "item": pa.array(np.tile(sources, len(sources)), pa.string()), "value": pa.array(value),
    })


def source_divergence(docs: DataFrame, least: int = 30, ranks: int = 50, limit: int = SENT_BYTES) -> DataFrame:
    """Rows (lang, source, part, item, value, rank): how sources of a language differ in their terms.

    Terms in at least ``least`` documents of a language are kept.  A term's share is its
    smoothed share of the occurrences of all kept terms, in billionths.  Part ``pair``
    has, for every other source of the language, the summed differences of all shares;
    part ``term`` has the ``ranks`` terms whose share exceeds that of the whole language
    most.  Null texts, languages and sources count as empty; repeated rows count as often
    as they occur.  Ties are ranked by item.
    """
    scratch = Scratch(docs.sparkSession, "source-audit")
    text = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kept = scratch.keep(frequent_terms(text, least))
    counts = scratch.keep(occurrences(text, kept, limit))

    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = text.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = scratch.keep(groups.join(sizes, "lang", "left").fillna(0, ["total", "kept"]))
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", share("n", "total", "kept").alias("share"))

    cells = groups.groupBy("lang").agg((F.count("*") * F.max("kept")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    blocks = cells // CELLS + 1
    block = F.pmod(F.xxhash64("term"), F.lit(blocks).cast("long")).alias("block")
    absent = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "source", F.lit(None).cast("string").alias("term"), share("0", "total", "kept").alias("share"))
    tables = shares.select("lang", block, "source", "term", "share").union(absent).groupBy("lang", "block")
    pairs = tables.applyInArrow(_distances, "lang string, source string, item string, value long").where("source <> item")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("kept").alias("kept"))
    common = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(whole, "lang").select("lang", "term", share("n", "total", "kept").alias("common"))
    above = shares.join(common, ["lang", "term"]).where("share > common").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("common")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)
    return ranked(pairs, "pair").union(ranked(above, "term").where(F.col("rank") <= ranks))
