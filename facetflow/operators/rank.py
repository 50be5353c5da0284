"""Sorts, limits, top-k and numbered leaderboards.

``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps its own best
k rows and only those are merged, so a top-k never sorts the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by(df: DataFrame, measure: str, ties: Sequence[str] = ()) -> DataFrame:
    """Full order by ``measure`` descending (nulls last), then ``ties`` ascending (nulls last)."""
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_last(t) for t in ties])


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows; of a sorted table, each task hands on only its own first ones."""
    return df.limit(n)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """Top ``k`` rows with a 1-based ``name`` column in ``order``.

    The limit runs first (TakeOrderedAndProject), so the numbering window sees k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank", k: int | None = None
) -> DataFrame:
    """1-based row number within each partition; keep the first ``k`` when given.

    Meant for small, already aggregated inputs (one row per key); a rank filter is
    planned as a per-task group limit before the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w).cast("int"))
    return out.where(F.col(name) <= k) if k is not None else out
