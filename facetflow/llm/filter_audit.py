"""What a corpus loses to each of its filters, alone and after others, in every order.

Documents are reduced to the combination of filters they fail.  Copies of earlier texts
are found by a left-semi join of the texts with the first document of each text, on hash
and exact text; their ids are united with those that fail the other filters.  The report
needs nothing but the number of documents per combination.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Conditions under which a document fails, over its ``text`` and ``words``.
FILTERS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * (char_length(text) - char_length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) > 3 * char_length(text)",
    "D": "text rlike '[#$%&*|]'",
}
#: The filter that removes copies of texts with a smaller doc_id.
COPIES = "E"


def copied(docs: DataFrame) -> DataFrame:
    """The ids (doc_id) of rows whose text a row with a smaller doc_id has too."""
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    first = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id")).alias("first")
    same = (F.col("own.hash") == F.col("first.hash")) & (F.col("own.text") == F.col("first.text"))
    return texts.alias("own").join(first, same & (F.col("first_id") < F.col("doc_id")), "left_semi").select("doc_id")


def failed_filters(docs: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """Rows (doc_id, part, failed): the document's language and a bit for each filter it fails.

    The bits follow the order of ``filters``; the next one marks copies.  Null texts and
    languages count as empty.  Rows that share a doc_id are one document, which fails
    what any of them fails.  A row without a doc_id is a document of its own and no copy.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    failed = sum((F.expr(f"int({condition})") * (1 << bit) for bit, condition in enumerate(filters.values())), F.lit(0))
    marks = texts.select("doc_id", "part", failed.alias("failed"))
    copies = copied(docs).select("doc_id", F.lit(None).cast("string").alias("part"), F.lit(1 << len(filters)).alias("failed"))
    named = marks.where("doc_id is not null").union(copies).groupBy("doc_id").agg(F.max("part").alias("part"), F.bit_or("failed").alias("failed"))
    return named.union(marks.where("doc_id is null"))


def filter_interactions(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS, copies: str = COPIES) -> DataFrame:
    """One row for each language, order of the filters and step, with what that step removes.

    Filters are named by one letter.  ``kept``, ``removed``, ``redundant`` (fails this
    filter, removed earlier), ``unique_fails`` (fails no other), ``good_lost`` and
    ``toxic_lost`` (removed here though labelled good, or toxic) count documents;
    ``shapley`` is what the filter removes, summed over all orders.  An empty table gives
    no rows.  A document with several labels is good or toxic if one of them says so.
    """
    names = "".join([*filters, copies])
    bit = f"shiftleft(1, instr('{names}', substr(filter_order, {{}}, 1)) - 1)".format
    earlier = f"aggregate(sequence(1, {len(names)}), 0, (bits, at) -> bits + if(at < step, {bit('at')}, 0))"
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    one = lambda condition: F.count_if(F.expr(condition))
    groups = failed_filters(docs, filters).join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("docs"), one("quality = 1").alias("good"), one("toxic = 1").alias("bad")
    )
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    cases = groups.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    cases = cases.withColumn("own", F.expr(bit("step"))).withColumns({"fails": F.expr("failed & own <> 0"), "gone": F.expr(f"failed & {earlier} <> 0")})
    total = lambda condition, column="docs": F.sum(F.when(F.expr(condition), F.col(column)).otherwise(0))
    report = cases.groupBy("part", "filter_order", "step", "own").agg(
        total("not fails and not gone").alias("kept"),
        total("fails and not gone").alias("removed"),
        total("fails and gone").alias("redundant"),
        total("failed = own").alias("unique_fails"),
        total("fails and not gone", "good").alias("good_lost"),
        total("fails and not gone", "bad").alias("toxic_lost"),
    )
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
