"""Packing documents into training sequences by power-of-two decomposition.

A document's tokens are cut into full sequences and, for the rest, the powers of two of
its length's binary digits.  Each piece is a sequence of its own: sequences of one length
form a bucket to draw batches from, none mixes documents, and none needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetflow.llm.storage import Scratch
from facetflow.llm.tokens import REMEMBERED, text_encoder

#: Bytes of token ids handed to Spark at once.
BATCH = 2 << 20


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two up to ``longest``, largest first, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(longest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048, remembered: int = REMEMBERED) -> DataFrame:
    """One row for each piece: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    ``tokenizer`` is the content of a tokenizer file; ``end_id`` follows each document,
    and a null text counts as empty.  ``start`` counts the document's ids before the
    piece, ``ids`` holds the piece as little-endian unsigned 32-bit integers.  A piece
    fills its sequence, so ``offset`` is 0.  Sequences are numbered without gaps, longest
    first.  ``longest`` has to be a power of two.  Rows that repeat a doc_id are packed
    as often as they come; an empty table gives no pieces.  ``remembered`` bounds the
    words whose ids a worker keeps: fewer take less memory and more time.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence has to be a power of two")
    ids = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer, remembered), TaskContext.get().partitionId()
        numbers, rows, size = dict.fromkeys(binary_lengths(2 * longest - 1, longest), 0), [], 0

        def flush() -> pa.RecordBatch:
            names, starts, lengths, totals, order, pieces = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(names, kind), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array([part] * len(rows), pa.int32()), pa.array(order, pa.int64()), pa.array(pieces, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "part", "number", "ids"],
            )

        for batch in batches:
            kind = batch.schema.field(0).type
            for name, text in zip(batch.column(0), batch.column(1)):
                tokens = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4").tobytes()
                name, start, total = name.as_py(), 0, len(tokens) // 4
                for length in binary_lengths(total, longest):
                    rows.append((name, start, length, total, numbers[length], tokens[4 * start : 4 * (start + length)]))
                    numbers[length] += 1
                    start += length
                    size += 4 * length
                    if size > BATCH:
                        yield flush()
                        rows, size = [], 0
        if rows:
            yield flush()

    schema = f"doc_id {ids}, start long, length long, doc_tokens long, part int, number long, ids binary"
    pieces = Scratch(docs.sparkSession, "packing").keep(docs.select("doc_id", "text").mapInArrow(run, schema), compression="zstd")
    # a row for each task and length: few enough for one task and for every executor
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    order = Window.orderBy(F.desc("length"), "part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "part", F.coalesce(F.sum("pieces").over(order), F.lit(0)).alias("first"))
    return pieces.join(F.broadcast(first), ["length", "part"]).select(
        "doc_id", "start", "length", "doc_tokens", (F.col("first") + F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids"
    )
