"""Term frequencies and BM25 full-text search.

Scoring never explodes the corpus: each document's term array gives its length and the
frequency of each query term directly.  Corpus statistics (N, mean length, document
frequency of each query term) are one global aggregate, a handful of numbers, after which
scoring is a per-row expression and the top-k a TakeOrderedAndProject.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetflow.functions.text import analyze_query, term_count, terms

K1 = 1.2
B = 0.75


def term_frequencies(df: DataFrame, ids: Sequence[str], text_col: str) -> DataFrame:
    """(ids..., term, tf) for every term of every document; documents with no terms give no rows.

    Each row of ``df`` is a document.  Its terms are counted in the row itself, in sorted
    order, so no task holds more than one document's terms.
    """
    docs = df.select(*ids, F.sort_array(terms(F.col(text_col))).alias("_terms")).where(F.size("_terms") > 0)
    size, term = F.size("_terms"), lambda at: F.get("_terms", at - 1)
    # where the last of each group of equal terms stands, from 1
    ends = F.filter(F.sequence(F.lit(1), size), lambda at: (at == size) | (term(at) != term(at + 1)))
    counted = F.transform("_ends", lambda end, i: F.struct(term(end).alias("term"), (end - F.coalesce(F.get("_ends", i - 1), F.lit(0))).cast("bigint").alias("tf")))
    return docs.withColumn("_ends", ends).select(*ids, F.inline(counted))


def bm25_idf(n_docs: float, df_t: float) -> float:
    return math.log(1.0 + (n_docs - df_t + 0.5) / (df_t + 0.5))


def bm25_scores(docs: DataFrame, text_col: str, query: str, k1: float = K1, b: float = B) -> DataFrame:
    """``docs`` with a ``score`` column (BM25 over ``text_col``); rows without a query term score 0.

    Repeated query terms count once.  Runs one small aggregate job for the statistics.
    """
    q_terms = analyze_query(query)
    arr = terms(F.col(text_col))
    with_terms = docs.withColumn("_terms", arr)
    tf_cols = {f"_tf{i}": term_count(F.col("_terms"), t) for i, t in enumerate(q_terms)}
    scored = with_terms.withColumns({"_dl": F.size("_terms"), **tf_cols}).drop("_terms")
    stat_aggs = [F.count(F.lit(1)).alias("n"), F.avg("_dl").alias("avgdl")] + [
        F.count_if(F.col(c) > 0).alias(c) for c in tf_cols
    ]
    stats = scored.agg(*stat_aggs).first()
    n_docs = float(stats["n"] or 0)
    avgdl = float(stats["avgdl"] or 0.0)
    score: Column = F.lit(0.0)
    for c in tf_cols:
        df_t = float(stats[c] or 0)
        if df_t == 0 or avgdl == 0:
            continue
        idf = bm25_idf(n_docs, df_t)
        tf = F.col(c).cast("double")
        norm = tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("_dl") / F.lit(avgdl))
        score = score + F.when(F.col(c) > 0, F.lit(idf) * tf * F.lit(k1 + 1.0) / norm).otherwise(0.0)
    return scored.withColumn("score", score).drop("_dl", *tf_cols)


def search(
    docs: DataFrame, text_col: str, query: str, size: int, ties: Sequence[Column], k1: float = K1, b: float = B
) -> DataFrame:
    """The ``size`` best documents with score > 0, ranked 1..size; ``ties`` break equal scores."""
    scored = bm25_scores(docs, text_col, query, k1, b).where(F.col("score") > 0)
    order = [F.desc("score"), *ties]
    best = scored.orderBy(*order).limit(size)
    from pyspark.sql import Window

    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
