"""Loads that let a delivered file into the fact table only if enough of its lines are good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.operators.quality import CheckFailed
from facetflow.operators.typed import FACT_SCHEMA, parse_fact_lines
from facetflow.plans.facts import LINES, STATE_CODES
from facetflow.session import checkpoint_dir, workspace
from facetflow.sinks.tables import append, ensure_table
from facetflow.sources.tables import read_table


def judge_lines(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Each line once, with its typed count, ``bad_count``, ``bad_state`` and the ``reasons`` it is bad for."""
    parsed = parse_fact_lines(lines.dropDuplicates(["file_name", "line_no"]))
    known = parsed.join(codes.select(F.col("code").alias("_code")), F.col("state") == F.col("_code"), "left")
    bad_state = F.col("_code").isNull()
    reasons = F.array_compact(F.array("_reject_reason", F.when(bad_state, F.lit("state: not a known code"))))
    return known.select(
        *lines.columns, "count", (~F.col("_accepted")).alias("bad_count"), bad_state.alias("bad_state"), reasons.alias("reasons")
    )


def judge_files(judged: DataFrame, most_bad_percent: int = 5) -> DataFrame:
    """Per file: its lines by fault, and whether it is held for having more bad lines than allowed."""
    files = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("bad_count").alias("bad_counts"), F.count_if("bad_state").alias("bad_states"),
        F.count_if(F.size("reasons") > 0).alias("bad_lines"),
    )
    held = F.col("bad_lines") * 100 > F.col("lines") * most_bad_percent
    return files.withColumn("held", held).withColumn("loaded_lines", F.when(held, F.lit(0)).otherwise(F.col("lines") - F.col("bad_lines")))


def load_gated(spark: SparkSession, lines: DataFrame, codes: DataFrame, target: str, most_bad_percent: int = 5) -> DataFrame:
    """Load the good lines of passing files; returns one row per file.

    Under ``target``: ``facts`` gets the good lines, ``rejects`` the bad lines of passing
    files with their reasons, ``quarantine`` every line of a held file.  Raises
    :class:`CheckFailed` when no line could be loaded; the other two are written even then.
    """
    checkpoint_dir(spark)
    judged = judge_lines(lines, codes).checkpoint()
    files = judge_files(judged, most_bad_percent).checkpoint()
    routed = judged.join(files.select("file_name", "held"), "file_name")
    good = F.size("reasons") == 0
    original = [*lines.columns, "reasons"]
    held = append(routed.where("held").select(*original), f"{target}/quarantine", "quarantine")
    rejected = append(routed.where(~F.col("held") & ~good).select(*original), f"{target}/rejects", "rejects")
    ensure_table(spark, f"{target}/facts", FACT_SCHEMA)
    loaded = append(routed.where(~F.col("held") & good).select("state", "color", "count"), f"{target}/facts", "facts")
    print(f"loaded {loaded} lines, rejected {rejected}, held back {held} in {files.where('held').count()} files")
    for row in files.where("held").orderBy(F.desc(F.col("bad_lines") / F.col("lines")), "file_name").limit(20).collect():
        print(f"held: {row.file_name}, {row.bad_lines} of {row.lines} lines bad")
    if not loaded:
        raise CheckFailed("no line was loaded")
    return files


def gated_file_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the delivered files that pass the checks and say what became of each file."""
    lines, codes = read_table(spark, tables_dir, LINES), read_table(spark, tables_dir, STATE_CODES)
    return load_gated(spark, lines, codes, target or workspace(spark, "gated_file_load"))


# --- reference SQL (DuckDB) --------------------------------------------------------------

GATED_FILE_LOAD_SQL = """
WITH l AS (
  SELECT file_name, trim(count_raw, ' ') AS c, state IS NULL OR state NOT IN (SELECT code FROM state_codes) AS bad_state
  FROM mm_rows QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
), j AS (
  SELECT file_name, bad_state, coalesce(c <> '' AND NOT (regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS INTEGER) IS NOT NULL), false) AS bad_count FROM l
), f AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE bad_count) AS bad_counts, count(*) FILTER (WHERE bad_state) AS bad_states,
         count(*) FILTER (WHERE bad_count OR bad_state) AS bad_lines
  FROM j GROUP BY file_name
)
SELECT *, bad_lines / lines > 0.05 AS held, CASE WHEN bad_lines / lines > 0.05 THEN 0 ELSE lines - bad_lines END AS loaded_lines FROM f
"""
