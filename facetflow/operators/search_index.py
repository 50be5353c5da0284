"""A stored full-text index: entries by term, so that a search reads only its own terms.

An index folder holds two Parquet tables:

- ``entries``: one folder for each load, with a row for every term of every document (the
  term, the document, how often it has the term, and its length), sorted by term.  A filter
  on terms therefore skips nearly all of a file by its statistics.
- ``files``: documents and words of every file in every load.  A file's latest load counts;
  entries of earlier ones, or of loads that failed half-way, are passed over.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.functions.text import analyze_query, terms
from facetflow.operators.rank import rank_within
from facetflow.operators.search import B, K1, bm25_idf
from facetflow.sinks.tables import table_exists

ENTRIES = "term string, source_file string, line_no int, tf long, length int, load string"
FILES = "source_file string, docs long, words long, load string"


def add_files(spark: SparkSession, index: str, docs: DataFrame, delivered: DataFrame | None = None) -> str:
    """Add the files that ``docs`` (source_file, line_no, text) come from; returns the load's name.

    A file added before is replaced.  Nothing that was stored for other files is read.
    ``delivered`` (source_file) may list more files than ``docs`` has, so that one
    without any document left is emptied.
    """
    previous = spark.read.schema(FILES).parquet(f"{index}/files").agg(F.max("load")).first()[0] if table_exists(spark, f"{index}/files") else None
    load = f"{int(previous.split('-')[0]) + 1 if previous else 1:09d}-{uuid.uuid4().hex}"
    cut = docs.select("source_file", "line_no", terms(F.col("text")).alias("terms")).withColumn("length", F.size("terms"))
    entries = cut.select("source_file", "line_no", "length", F.explode("terms").alias("term")).groupBy("term", "source_file", "line_no", "length").agg(F.count("*").alias("tf"))
    # a term that very many documents have is dealt out over several tasks
    placed = entries.repartitionByRange("term", "source_file", "line_no").sortWithinPartitions("term", "source_file", "line_no")
    placed.select("term", "source_file", "line_no", "tf", "length").write.parquet(f"{index}/entries/load={load}")
    figures = cut.select("source_file", F.lit(1).alias("docs"), F.col("length").alias("words"))
    if delivered is not None:
        figures = figures.union(delivered.select("source_file", F.lit(0), F.lit(0)))
    figures = figures.groupBy("source_file").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))
    figures.withColumn("load", F.lit(load)).write.mode("append").parquet(f"{index}/files")  # from here on the load counts
    return load


def search_index(spark: SparkSession, index: str, queries: Sequence[str], size: int = 10) -> DataFrame:
    """The ``size`` best documents of each query by BM25: query, rank, source_file, line_no, score, hits.

    Any term of a query matches, and ``hits`` counts all documents that have one.  Equal
    scores are ranked by source_file and line_no.  Only the entries of the queries' own
    terms and the figures of the files are read; those two give the same scores as a
    search through all documents.
    """
    live = spark.read.schema(FILES).parquet(f"{index}/files").groupBy("source_file").agg(F.max_by(F.struct("load", "docs", "words"), "load").alias("file")).select("source_file", "file.*")
    figures = live.agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).first()
    words = {query: analyze_query(query) for query in dict.fromkeys(queries)}
    wanted = sorted({term for found in words.values() for term in found})
    entries = spark.read.schema(ENTRIES).parquet(f"{index}/entries").where(F.col("term").isin(wanted))
    entries = entries.join(live.select("source_file", "load"), ["source_file", "load"], "left_semi")
    spread = {row.term: row["count"] for row in entries.groupBy("term").count().collect()}  # one row per query term
    weights = [(query, term, bm25_idf(figures.docs, spread[term])) for query, found in words.items() for term in found if term in spread]
    mean = (figures.words or 0) / (figures.docs or 1) or 1.0
    matched = entries.join(F.broadcast(spark.createDataFrame(weights, "query string, term string, idf double")), "term")
    part = F.col("idf") * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("length") / mean))
    scored = matched.groupBy("query", "source_file", "line_no").agg(F.sum(part).alias("score"))
    best = rank_within(scored, ["query"], [F.desc("score"), F.asc("source_file"), F.asc("line_no")], k=size)
    return best.join(scored.groupBy("query").agg(F.count("*").alias("hits")), "query").select("query", "rank", "source_file", "line_no", "score", "hits")
