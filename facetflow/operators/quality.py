"""Data-quality rules evaluated in one aggregation pass.

A rule is (name, column, failing-count expression).  :func:`run_checks` computes every
rule's failing count in a single ``agg`` and returns one report row per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Rule:
    rule: str
    column: str | None
    failing: Callable[[], Column]
    # A table joined in before the check (for allowed-value lists), and its key column.
    lookup: DataFrame | None = None
    lookup_key: str | None = None


def not_empty() -> Rule:
    """Fails (1) when there are no rows."""
    return Rule("not_empty", None, lambda: F.when(F.count(F.lit(1)) == 0, 1).otherwise(0))


def not_null(column: str) -> Rule:
    """Failing = rows where ``column`` is null."""
    return Rule("not_null", column, lambda: F.count_if(F.col(column).isNull()))


def in_table(column: str, allowed: DataFrame, key: str) -> Rule:
    """Failing = rows whose non-null ``column`` is not exactly a value of ``allowed[key]``."""
    marker = f"_allowed_{column}"
    return Rule(
        "allowed_values", column,
        lambda: F.count_if(F.col(column).isNotNull() & F.col(marker).isNull()),
        lookup=allowed.select(F.col(key).alias(marker)).distinct(),
        lookup_key=marker,
    )


def run_checks(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule, column, checked (rows), failing, passed."""
    data = df
    for r in rules:
        if r.lookup is not None:
            allowed = r.lookup
            data = data.join(allowed, data[r.column] == allowed[r.lookup_key], "left")
    aggs = [F.count(F.lit(1)).alias("checked")] + [
        r.failing().cast("bigint").alias(f"f{i}") for i, r in enumerate(rules)
    ]
    summary = data.agg(*aggs)
    rows = [
        F.struct(
            F.lit(r.rule).alias("rule"),
            F.lit(r.column).cast("string").alias("column"),
            F.col(f"f{i}").alias("failing"),
        )
        for i, r in enumerate(rules)
    ]
    return summary.select("checked", F.explode(F.array(*rows)).alias("r")).select(
        "r.rule", "r.column", F.col("checked").cast("bigint"), F.col("r.failing").cast("bigint").alias("failing"),
        (F.col("r.failing") == 0).alias("passed"),
    )


class CheckFailed(RuntimeError):
    """Raised when a required data-quality rule fails."""


def enforce(report: DataFrame, rules: Sequence[str] = ("not_empty",)) -> None:
    """Raise :class:`CheckFailed` when any of ``rules`` failed in ``report``."""
    failed = report.where(F.col("rule").isin(list(rules)) & ~F.col("passed")).collect()
    if failed:
        raise CheckFailed(f"data-quality checks failed: {[(r['rule'], r['column']) for r in failed]}")
