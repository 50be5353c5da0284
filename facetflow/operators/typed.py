"""Typing fact lines: strict count parsing with reject accounting.

A line is accepted when its count cell is blank (null count) or an optional sign and
ASCII digits within 32 bits after trimming spaces.  State and colour are kept exactly:
they are case- and space-sensitive keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetflow.functions.parsing import count_cell, count_reject_reason

# The typed fact table: keyword, keyword, 32-bit integer.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType(), metadata={"mapping": "keyword"}),
        T.StructField("color", T.StringType(), metadata={"mapping": "keyword"}),
        T.StructField("count", T.IntegerType(), metadata={"mapping": "integer"}),
    ]
)


def parse_fact_lines(
    lines: DataFrame, state: str = "state", color: str = "color", count_raw: str = "count_raw"
) -> DataFrame:
    """Add ``count`` (int), ``_accepted`` (bool) and ``_reject_reason`` to fact lines."""
    value, accepted = count_cell(F.col(count_raw))
    return lines.withColumns(
        {
            "count": value,
            "_accepted": accepted,
            "_reject_reason": count_reject_reason(F.col(count_raw)),
        }
    ).withColumnRenamed(state, "state").withColumnRenamed(color, "color")


def accepted_facts(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines as typed facts (state, color, count), plus any ``keep`` columns."""
    parsed = parse_fact_lines(lines)
    return parsed.where("_accepted").select(*keep, "state", "color", "count")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with every original column and a ``reason``."""
    parsed = parse_fact_lines(lines)
    original = [c for c in lines.columns]
    return parsed.where(~F.col("_accepted")).select(*original, F.col("_reject_reason").alias("reason"))


def describe_schema(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, column, type) for each column of ``df``; no job runs."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
