"""Finding personal data: known shapes, and identifiers that stand where those do.

Entities of a known shape are the seeds.  The two words before each form a pattern.
Patterns and the identifiers they precede make a graph, over which confidence is passed
back and forth: a pattern is as good as the identifiers it finds, an identifier as good
as its patterns.  Good patterns then give identifiers that no known shape covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetflow.llm.storage import Scratch

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Strings that may be identifiers: up to three letters, a digit, and at least four more characters.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]{0,3}[0-9][A-Za-z0-9._/-]{3,}[A-Za-z0-9]")
WORDS = re.compile(r"[^\W\d_]+").findall
#: Characters before an identifier in which its pattern's two words are looked for.
REACH = 80
#: A pattern is trusted if it precedes this many different identifiers that are known or
#: themselves trusted, and this share of all is sure.
SUPPORT = 3
TRUST = 0.8
ROUNDS = 3

SPAN = "struct<start:int,kind_no:int,end:int,kind:string>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
            at = text.find("@", free)
        else:
            free, at = at + 1, text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all entities of a known shape, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def mentions(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """All possible identifiers after two words: their place, pattern, and whether the shape is known."""
    spans = [(a, b, True) for a, _, b in known]
    taken = 0
    for m in IDENTIFIER.finditer(text):
        while taken < len(known) and known[taken][2] <= m.start():
            taken += 1
        if all(k[0] >= m.end() or k[2] <= m.start() for k in known[max(0, taken - 1) : taken + len(KINDS)]):
            spans.append((m.start(), m.end(), False))
    found = []
    for start, end, seed in spans:
        before = WORDS(text[max(0, start - REACH) : start].lower())[-2:]
        if len(before) == 2:
            found.append({"start": start, "end": end, "pattern": " ".join(before), "name": text[start:end], "seed": seed})
    return found


def trusted_patterns(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Patterns (column pattern) whose identifiers are mostly known or stand after other good patterns.

    ``pairs`` has a row (pattern, name, seed) for each different pair; ``seed`` is 1 for
    identifiers of a known shape and 0 for others.
    """
    sure = pairs.withColumn("sure", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        support = F.count_if(F.col("sure") >= TRUST).alias("support")
        patterns = sure.groupBy("pattern").agg(F.avg("sure").alias("trust"), support).where(F.col("support") >= SUPPORT)
        patterns = scratch.keep(patterns)
        # an identifier is as sure as that one of its patterns is right
        names = pairs.where("seed = 0").join(patterns, "pattern").groupBy("name").agg((1 - F.exp(F.sum(F.log1p(-F.least("trust", F.lit(0.99)))))).alias("found"))
        sure = pairs.join(names, "name", "left").withColumn("sure", F.when(F.col("seed") == 1, 1.0).otherwise(F.coalesce("found", F.lit(0.0))))
    return patterns.where(F.col("trust") >= TRUST).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row (doc_id, entities) for each row of ``docs``.

    ``entities`` is an array of (start, kind_no, end, kind) in order: email, ip, card and
    phone by their shapes, and context for identifiers found by trusted patterns.
    Positions are code points, the end exclusive.  Null and empty texts have none.  Rows
    are told apart by doc_id; rows that repeat one share what patterns find.
    """
    scratch, ids = Scratch(docs.sparkSession, "personal-data"), docs.schema["doc_id"].dataType.simpleString()
    span_type = pa.struct([("start", pa.int32()), ("kind_no", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    mention_type = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("name", pa.string()), ("seed", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, around = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                known = known_spans(text)
                spans.append([{"start": a, "kind_no": k, "end": b, "kind": KINDS[k]} for a, k, b in known])
                around.append(mentions(text, known))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span_type)), pa.array(around, pa.list_(mention_type))], ["doc_id", "known", "mentions"])

    schema = f"doc_id {ids}, known array<{SPAN}>, mentions array<struct<start:int,end:int,pattern:string,name:string,seed:boolean>>"
    found = scratch.keep(docs.select("doc_id", "text").mapInArrow(run, schema))
    single = found.select("doc_id", F.inline("mentions"))
    pairs = scratch.keep(single.groupBy("pattern", "name").agg(F.max(F.col("seed").cast("int")).alias("seed")))
    new = single.where("not seed and doc_id is not null").join(trusted_patterns(pairs, scratch), "pattern")
    kind = F.struct("start", F.lit(len(KINDS)).alias("kind_no"), "end", F.lit("context").alias("kind"))
    new = new.groupBy("doc_id").agg(F.collect_set(kind).alias("new"))
    return found.join(new, "doc_id", "left").select(
        "doc_id", F.array_sort(F.concat("known", F.coalesce("new", F.array().cast(f"array<{SPAN}>")))).alias("entities")
    )
