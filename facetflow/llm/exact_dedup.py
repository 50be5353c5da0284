"""Exact duplicates by digest, with the most frequent digests handled apart.

Misra-Gries summaries of every task find all digests that more than one in
``heavy + 1`` rows have.  Their counts and winners are then computed exactly and sent to
every task, which settles their rows in place.  Only the other digests are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.llm.storage import Scratch

#: ASCII white space, which does not count when texts are compared.
SPACE = " \t\n\x0b\f\r"
#: Digests that a summary holds, and the most that are sent to every task (about 100 bytes each).
HEAVY = 1000


def summarise(counts: dict, more: Counter, size: int) -> dict:
    """Misra-Gries: merge ``more`` into ``counts`` and keep at most ``size`` keys.

    The keys kept include all that more than one in ``size + 1`` of the items had.
    """
    merged = more + Counter(counts)
    if len(merged) <= size:
        return merged
    cut = sorted(merged.values(), reverse=True)[size]
    return {k: n - cut for k, n in merged.items() if n > cut}


def frequent(digests: DataFrame, size: int = HEAVY) -> DataFrame:
    """At most ``size`` digests (column digest), among them all that more than one in ``size + 1`` rows have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        for batch in batches:
            counts = summarise(counts, Counter(batch.column(0).to_pylist()), size)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["digest", "n"])

    merged = digests.select("digest").mapInArrow(run, "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    top = merged.orderBy(F.desc("n"), "digest").limit(size + 1)
    cut = top.agg(F.when(F.count("*") > size, F.min("n")).otherwise(0).alias("cut"))
    return top.join(F.broadcast(cut), F.col("n") > F.col("cut")).select("digest")


def exact_duplicates(docs: DataFrame, heavy: int = HEAVY) -> DataFrame:
    """One row for each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without their ASCII white space; a null text
    counts as empty.  Of equal texts the one with the most code points stays, then the
    smallest doc_id.  Rows that repeat a doc_id with an equal text stay or go together.
    A null doc_id is kept only in a group that has no other, and comes last in a tie.
    """
    text = F.coalesce("text", F.lit(""))
    digests = Scratch(docs.sparkSession, "exact-dedup").keep(
        docs.select("doc_id", F.char_length(text).alias("size"), F.unhex(F.sha2(F.translate(text, SPACE, ""), 256)).alias("digest"))
    )

    def winners(rows: DataFrame) -> DataFrame:
        best = F.min(F.struct(F.col("doc_id").isNull(), -F.col("size"), "doc_id"))
        return rows.groupBy("digest").agg(best["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))

    often = F.broadcast(frequent(digests, heavy))
    settled = digests.join(F.broadcast(winners(digests.join(often, "digest", "left_semi"))), "digest")
    rest = digests.join(often, "digest", "left_anti")
    rest = rest.join(winners(rest), "digest")
    return settled.union(rest.select(settled.columns)).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, heavy: int = HEAVY) -> DataFrame:
    """The rows of ``docs`` that stay; rows without a doc_id all stay, as they can't be told apart."""
    gone = exact_duplicates(docs, heavy).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
