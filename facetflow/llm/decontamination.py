"""Finding benchmark passages in training documents by spaced-seed hashing.

A seed hashes the words at a mask's marked positions and ignores the others, so a changed
word does not hide a passage from every seed.  Seeds of the benchmark are joined with
those of all documents; around each hit the words are compared one by one.  The two masks
miss no passage of 13 words with up to two changed ones.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word positions that count (1) and that are ignored (0).
MASKS = ("11101011", "110100111")
#: A passage is contaminated if this many words in a row agree with an item in
#: ``AGREE`` of their places.  Of a shorter item all words count, in the same share.
STRETCH = 13
AGREE = 0.8
#: Words of the benchmark items that are sent to every task at once (about 50 bytes each).
BLOCK = 500_000


#: Scripts without spaces between words (Thai and Lao, Burmese, Khmer, Japanese and Chinese
#: letters, by code point); each of their letters counts as a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of a text: its runs of letters and digits."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    spaced = F.when(ascii_only | ~text.rlike(UNSPACED), text).otherwise(F.regexp_replace(text, f"({UNSPACED})", " $1 "))
    return F.transform(F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def short_masks(size: int) -> list[str]:
    """Masks that miss no item of ``size`` words with the share of changed words it may have.

    The words are cut into parts, two more than words may change, and each mask ignores as
    many parts as words may change; one of them ignores every changed word.
    """
    changes = size - ceil(size * AGREE)
    parts = [i * (changes + 2) // size if changes else 0 for i in range(size)]
    return ["".join("0" if part in ignored else "1" for part in parts) for ignored in combinations(range(changes + 2), changes)] if changes else ["1" * size]


def _seeds(words: str, at: str, masks: list[str]) -> Column:
    """The seed of every mask that fits at position ``at``; null for those that do not."""
    def seed(mask: str) -> Column:
        marked = [F.get(F.col(words), F.col(at) + i) for i, m in enumerate(mask) if m == "1"]
        return F.when(F.col(at) + len(mask) <= F.size(words), F.xxhash64(F.lit(mask), *marked))

    return F.array(*[seed(m) for m in masks])


def _positions(words: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.size(words) - 1))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage.

    Columns: doc_id, item_id, start (the passage's first word in the document), words
    (its length) and equal (how many of its words agree with the item).  Case and
    punctuation do not count.  Null and empty texts hold nothing; repeated rows of
    either table change nothing.  Items of all lengths are searched, but short ones make
    the search larger, by up to six more seeds a word for every length that occurs.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).where(F.size("item") > 0).distinct()
    sizes = items.agg(F.sum(F.size("item")), F.collect_set(F.when(F.size("item") < STRETCH, F.size("item")))).first()
    blocks = -(-(sizes[0] or 0) // BLOCK)
    masks = [*MASKS, *(mask for size in sorted(sizes[1]) for mask in short_masks(size))]

    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("doc")).where(F.size("doc") > 0)
    seeds = texts.select("doc_id", "doc", _positions("doc").alias("at")).select("doc_id", "doc", "at", F.explode(_seeds("doc", "at", masks)).alias("seed"))
    own = items.select("item_id", "item", _positions("item").alias("place"))
    own = own.select("item_id", "item", "place", F.explode(_seeds("item", "place", masks)).alias("seed")).where("seed is not null")

    def found(block: int) -> DataFrame:
        part = own.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        hits = seeds.join(F.broadcast(part.select("seed", "item_id", "place")), "seed")
        return hits.join(F.broadcast(part.select("item_id", "item").distinct()), "item_id")

    if not blocks:
        hits = seeds.join(own, "seed").limit(0)
    else:
        hits = reduce(DataFrame.union, [found(k) for k in range(blocks)])
    # place of the item's first word in the document, and which of its words agree there
    shift = F.col("at") - F.col("place")
    same = F.transform("item", lambda w, i: F.coalesce(F.when(shift + i >= 0, F.get(F.col("doc"), shift + i)) == w, F.lit(False)).cast("int"))
    width = F.least(F.size("item"), F.lit(STRETCH))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("same") - F.col("width")),
        lambda s: F.struct(F.aggregate(F.slice("same", s + 1, F.col("width")), F.lit(0), lambda a, x: a + x).alias("equal"), (-s).alias("place")),
    )
    best = hits.select("doc_id", "item_id", shift.alias("shift"), width.alias("width"), same.alias("same")).distinct()
    best = best.select("doc_id", "item_id", "shift", "width", F.array_max(windows).alias("best"))
    passages = best.where(F.col("best.equal") >= F.ceil(F.col("width") * AGREE)).select(
        "doc_id", "item_id", F.struct(F.col("best.equal").alias("equal"), "width", (F.col("shift") - F.col("best.place")).alias("start")).alias("hit")
    )
    return passages.groupBy("doc_id", "item_id").agg(F.max("hit").alias("hit")).select(
        "doc_id", "item_id", F.col("hit.start").alias("start"), F.col("hit.width").alias("words"), F.col("hit.equal").alias("equal")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark; rows without a doc_id stay."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
