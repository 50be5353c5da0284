"""Token-id files: documents as entropy-coded frames in a Parquet container.

A frame holds whole documents in ascending doc_id order, a frequency table that all of
its blocks share, and blocks that decode independently of each other.  Spark writes and
reads the files, so they may lie in any store, and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facetflow.llm.rans import Table, decode_block, encode_block
from facetflow.llm.tokens import text_encoder

#: A frame is closed at the first document end after this many tokens.
FRAME = 1 << 22
BLOCK = 1 << 19
#: Row-group bytes of the files: a few frames, so that readers can share out a file.
GROUP = 16 << 20

BLOCKS = "array<struct<tokens:long,lanes:int,steps:array<long>,places:array<long>,states:binary,words:binary,checksum:long>>"


def _frame(ids: list[np.ndarray], symbols: int) -> dict:
    flat = np.concatenate(ids)
    table = Table.of(np.bincount(flat, minlength=symbols))
    return {"symbols": table.to_bytes(), "blocks": [encode_block(flat[at : at + BLOCK], table) for at in range(0, len(flat), BLOCK)]}


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write the token ids of every text to ``path``, in ascending doc_id order.

    ``tokenizer`` is the content of a tokenizer file.  ``end_id`` follows each document;
    a null text counts as empty and has this id alone.  Rows that repeat a doc_id are
    written one after the other; rows with a null doc_id come first.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    schema = f"part int, frame int, before long, doc_ids array<{ids}>, doc_tokens array<long>, symbols binary, blocks {BLOCKS}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        names, held, tokens, frame, before = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            row = {"part": part, "frame": frame, "before": before, "doc_ids": names, "doc_tokens": [len(x) for x in held]}
            return pa.RecordBatch.from_pylist([row | _frame(held, vocabulary)], schema=arrow)

        for batch in batches:
            arrow = _arrow_schema(batch.schema.field(0).type)
            for name, text in zip(batch.column(0), batch.column(1)):
                names.append(name.as_py())
                held.append(np.append(encoder.encode(text.as_py()), np.uint32(end_id)))
                tokens += len(held[-1])
                if tokens >= FRAME:
                    yield close()
                    names, held, frame, before, tokens = [], [], frame + 1, before + tokens, 0
        if held:
            yield close()

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(run, schema).write.options(**{"parquet.block.size": GROUP, "compression": "none"}).parquet(path)


def _arrow_schema(ids: pa.DataType) -> pa.Schema:
    block = pa.struct([("tokens", pa.int64()), ("lanes", pa.int32()), ("steps", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())), ("states", pa.binary()), ("words", pa.binary()), ("checksum", pa.int64())])
    return pa.schema([("part", pa.int32()), ("frame", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(ids)), ("doc_tokens", pa.list_(pa.int64())), ("symbols", pa.binary()), ("blocks", pa.list_(block))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids) of the files at ``path``.

    ``start`` counts the ids of all documents before this one; ``ids`` has them as
    little-endian unsigned 32-bit integers.  Every block is checked against its checksum.
    """
    frames = spark.read.parquet(path)
    ids = frames.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                table = Table.from_bytes(row["symbols"][0].as_py())
                flat = np.concatenate([decode_block(b.as_py(), table) for b in row["blocks"][0]]).astype("<u4")
                sizes = row["doc_tokens"].flatten().to_numpy()
                ends = np.cumsum(sizes)
                columns = {
                    "part": pa.array(np.full(len(sizes), row["part"][0].as_py(), np.int32)),
                    "doc_id": row["doc_ids"].flatten(),
                    "place": pa.array(row["before"][0].as_py() + ends - sizes),
                    "n_tokens": pa.array(sizes),
                    "ids": pa.array([flat[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    # one row for each part of the files, so the running total fits one task
    sizes = frames.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.select("part", before.alias("part_start"))
    docs = frames.mapInArrow(run, f"part int, doc_id {ids}, place long, n_tokens long, ids binary")
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("part_start") + F.col("place")).alias("start"), "n_tokens", "ids")
