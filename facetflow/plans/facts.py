"""Jobs over fact CSV lines (table ``mm_rows``: file_name, line_no, state, color, count_raw).

The lines are CSV data lines of headed ``State,Color,Count`` files as the loader sees them.
Counts are parsed strictly (see :mod:`facetflow.operators.typed`); state and colour are
exact keywords, so ``'CA'``, ``'ca'`` and ``' CA'`` are different values.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetflow.functions.formatting import thousands, two_decimals
from facetflow.functions.parsing import NUMBER_TYPES, number_text, number_type
from facetflow.operators.aggregate import count_by, distinct_counts, facets, totals, totals_by_each
from facetflow.operators.merge import read_upserted, upsert
from facetflow.operators.quality import enforce, run_checks, not_empty, not_null, in_table
from facetflow.operators.rank import preview, rank_within, ranked_top_k, sort_by
from facetflow.operators.typed import FACT_SCHEMA, accepted_facts, describe_schema, parse_fact_lines
from facetflow.session import checkpoint_dir, workspace
from facetflow.sinks.tables import (
    append,
    bulk_actions,
    current_version,
    ensure_table,
    export_bulk,
    load_batches,
    read_batches,
    read_bulk,
    read_current,
    read_jdbc,
    replace,
    table_exists,
    write_dataset,
    write_jdbc,
    write_partitioned,
)
from facetflow.sources.csv import FACT_HEADER, read_csv_by_name
from facetflow.sources.tables import read_dataset, read_table

LINES = "mm_rows"
STATE_CODES = "state_codes"
LINE_SCHEMA = "file_name string, line_no int, state string, color string, count_raw string"


def fact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines as typed facts (state, color, count), repeats included."""
    return accepted_facts(fact_lines(spark, tables_dir))


# --- CSV -> totals -> two published tables -> verify -> report -------------------------


def state_color_totals(accepted: DataFrame, processed_at=None, first: int | None = None) -> DataFrame:
    """Per facet ('state', 'color') and key: total_records, total_count, avg_count (states
    only), rank by total_count descending (nulls last, ties by key, null key last) and one
    processing time for the whole run.  With ``first`` only that many keys of each facet are
    kept; every task then drops the others before they are ranked."""
    at = processed_at or datetime.now(timezone.utc)
    t = totals_by_each(accepted, ["state", "color"], "count", avg_for=["state"])
    ranked = rank_within(t, ["facet"], [F.desc_nulls_last("total_count"), F.asc_nulls_last("key")], k=first)
    return ranked.select(
        "facet", "key", "total_records", "total_count", "avg_count", "rank",
        F.lit(at).cast("timestamp").alias("processed_at"),
    )


def publish_totals(spark: SparkSession, result: DataFrame, target: str) -> dict[str, str]:
    """Replace the state and colour totals tables under ``target`` with this run's rows."""
    paths = {"state": f"{target}/state_totals", "color": f"{target}/color_totals"}
    replace(
        result.where(F.col("facet") == "state").select(
            F.col("key").alias("state"), "total_records", "total_count", "avg_count", "processed_at"
        ),
        paths["state"],
    )
    replace(
        result.where(F.col("facet") == "color").select(
            F.col("key").alias("color"), "total_records", "total_count", "processed_at"
        ),
        paths["color"],
    )
    return paths


def verify_tables(spark: SparkSession, paths: dict[str, str], fresh: DataFrame | None = None) -> DataFrame:
    """Per published table: documents, top 3 keys by total_count and, against a fresh
    computation (facet, key, total_records, total_count), rows missing and extra."""
    rows = []
    for facet, path in paths.items():
        table = read_current(spark, path).select(F.col(facet).alias("key"), "total_records", "total_count")
        documents = table.count()
        top = preview(sort_by(table, "total_count", ["key"]), 3)
        top3 = [r["key"] for r in top.collect()]
        missing = extra = None
        if fresh is not None:
            expected = fresh.where(F.col("facet") == facet).select("key", "total_records", "total_count")
            missing = expected.exceptAll(table).count()
            extra = table.exceptAll(expected).count()
        rows.append((facet, documents, top3, missing, extra, missing == 0 and extra == 0))
        print(f"published {facet}: {documents} documents, top 3 {top3}")
    schema = "facet string, documents bigint, top3 array<string>, missing bigint, extra bigint, matches boolean"
    return spark.createDataFrame(rows, schema)


def leaderboard(totals_df: DataFrame, facet: str, k: int) -> DataFrame:
    """Numbered top-k rows of one facet with report text."""
    rows = totals_df.where(F.col("facet") == facet)
    best = ranked_top_k(rows, [F.desc_nulls_last("total_count"), F.asc_nulls_last("key")], k, name="position")
    avg_text = two_decimals(F.col("avg_count")) if facet == "state" else F.lit(None).cast("string")
    return best.select(
        F.lit(facet).alias("facet"), "position", "key", "total_records", "total_count",
        thousands(F.col("total_count")).alias("total_count_text"), avg_text.alias("avg_text"),
    )


def state_color_refresh(spark: SparkSession, tables_dir: str, processed_at=None, target: str | None = None) -> DataFrame:
    """Read fact lines, total them per state and per colour, replace the two published
    tables, verify them and print a report.  Returns the totals of this run."""
    lines = fact_lines(spark, tables_dir)
    print("columns:", *[f"{name} {kind}" for _, name, kind in describe_schema(lines)])
    seen = Observation("fact_lines")
    parsed = parse_fact_lines(lines).observe(
        seen, F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("_accepted")).alias("rejected")
    )
    checkpoint_dir(spark)
    result = state_color_totals(parsed.where("_accepted"), processed_at).checkpoint(eager=True)
    print("lines:", seen.get.get("lines"), "rejected:", seen.get.get("rejected"))
    paths = publish_totals(spark, result, target or workspace(spark, "state_color_refresh"))
    verify_tables(spark, paths)
    for facet, k in (("state", 5), ("color", 10)):
        for row in leaderboard(result, facet, k).collect():
            print(f"{facet} {row['position']}. {row['key']}: {row['total_count_text']}")
    return result


def ranked_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 states and top 10 colours by total count, numbered, with report text."""
    sizes = {"state": 5, "color": 10}
    return report_rows(state_color_totals(facts(spark, tables_dir), first=max(sizes.values())), sizes)


def report_rows(ranked: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Report text for the first ``sizes[facet]`` ranked rows of each facet, from one pass
    over already ranked totals."""
    keep = None
    for facet, k in sizes.items():
        cond = (F.col("facet") == facet) & (F.col("rank") <= k)
        keep = cond if keep is None else keep | cond
    avg_text = F.when(F.col("facet") == "state", two_decimals(F.col("avg_count")))
    return ranked.where(keep).select(
        "facet", F.col("rank").alias("position"), "key", "total_records", "total_count",
        thousands(F.col("total_count")).alias("total_count_text"), avg_text.alias("avg_text"),
    )


def verify_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the totals, then check each published table against a fresh computation."""
    target = workspace(spark, "verify_published")
    state_color_refresh(spark, tables_dir, target=target)
    paths = {"state": f"{target}/state_totals", "color": f"{target}/color_totals"}
    fresh = totals_by_each(facts(spark, tables_dir), ["state", "color"], "count").checkpoint(eager=True)
    return verify_tables(spark, paths, fresh)


# --- typed table with reject accounting ----------------------------------------------


def load_typed(spark: SparkSession, lines: DataFrame, table: str, rejects: str) -> dict[str, int]:
    """Create the typed fact table if absent, append accepted lines, write rejected lines
    with their reason, and return the counts."""
    created = ensure_table(spark, table, FACT_SCHEMA)
    parsed = parse_fact_lines(lines)
    accepted = append(parsed.where("_accepted").select("state", "color", "count"), table, "accepted")
    rejected = append(
        parsed.where(~F.col("_accepted")).select(*lines.columns, F.col("_reject_reason").alias("reason")),
        rejects,
        "rejected",
    )
    rows = spark.read.parquet(table).count()
    print(f"table {'created' if created else 'kept'}, accepted: {accepted}, rejected: {rejected}, rows now: {rows}")
    return {"accepted": accepted, "rejected": rejected, "table_rows": rows}


def typed_index_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the lines into the typed table, then top-5 state and colour facets of the table."""
    work = workspace(spark, "typed_index_facets")
    load_typed(spark, fact_lines(spark, tables_dir), f"{work}/facts", f"{work}/rejects")
    table = spark.read.parquet(f"{work}/facts")
    return facets(table, ["state", "color"], 5)


def load_csv_files(spark: SparkSession, path: str, table: str, rejects: str) -> DataFrame:
    """Load headed fact CSV files into the typed table by column name and print the counts."""
    cells = read_csv_by_name(spark, path, list(FACT_HEADER))
    load_typed(spark, cells.withColumnsRenamed(FACT_HEADER), table, rejects)
    return spark.read.parquet(table)


def inferred_csv_totals(spark: SparkSession, path: str) -> DataFrame:
    """State totals of headed fact CSV files, with the type that all Count cells together allow.

    One cell such as 'abc' makes the column text; the numbers among its cells are added up all
    the same.  Prints the row count, the inferred schema and the ten largest states.
    """
    checkpoint_dir(spark)
    cells = read_csv_by_name(spark, path, list(FACT_HEADER)).withColumnsRenamed(FACT_HEADER)
    number = number_text(F.col("count_raw"))
    states = cells.groupBy("state").agg(
        F.count(F.lit(1)).alias("total_records"), F.sum(number).alias("total_count"), F.avg(number).alias("avg_count"), F.max(number_type(F.col("count_raw"))).alias("kind")
    ).checkpoint(eager=True)  # one row per state
    found = states.agg(F.sum("total_records").alias("rows"), F.max("kind").alias("kind")).first()
    count_type = "string" if found.kind is None else NUMBER_TYPES[found.kind]
    print("rows:", found.rows or 0, "columns: State string, Color string, Count", count_type)
    for row in preview(sort_by(states, "total_count", ["state"])).collect():
        print(f"{row.state}: {row.total_count}")
    return states.drop("kind").withColumn("count_type", F.lit(count_type))


# --- keyword queries and counts --------------------------------------------------------


def match(df: DataFrame, field: str, value: str, size: int = 10) -> DataFrame:
    """Up to ``size`` rows whose ``field`` equals ``value`` exactly, with the total hits."""
    hits = df.where(F.col(field) == F.lit(value))
    total = hits.count()
    return hits.limit(size).withColumn("total_hits", F.lit(total).cast("bigint"))


def match_state(spark: SparkSession, tables_dir: str, value: str = "CA", size: int = 10) -> DataFrame:
    return match(facts(spark, tables_dir), "state", value, size).select("state", "color", "count", "total_hits")


def keyword_filter_facets(spark: SparkSession, tables_dir: str, value: str = "CA", size: int = 5) -> DataFrame:
    """Colour facets among documents whose state equals ``value``."""
    kept = facts(spark, tables_dir).where(F.col("state") == F.lit(value))
    checkpoint_dir(spark)
    counts = count_by(kept, "color", name="doc_count").checkpoint(eager=True)  # one row per colour
    hits = counts.agg(F.sum("doc_count")).first()[0] or 0
    top = ranked_top_k(counts.where(F.col("color").isNotNull()), [F.desc("doc_count"), F.asc("color")], size)
    return top.select("rank", "color", "doc_count", F.lit(hits).cast("bigint").alias("hits"))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines per colour value exactly as given, null kept, unlimited."""
    return count_by(fact_lines(spark, tables_dir), "color", name="records")


def unknown_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null state values that are not exactly an allowed code, with occurrences."""
    codes = read_table(spark, tables_dir, STATE_CODES).select("code")
    counts = count_by(fact_lines(spark, tables_dir).where(F.col("state").isNotNull()), "state", name="rows")
    return counts.join(codes, counts["state"] == codes["code"], "left_anti")


def state_region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per census region of the exact state code; unknown and null states in a null region."""
    codes = read_table(spark, tables_dir, STATE_CODES).select("code", "region")
    by_state = facts(spark, tables_dir).groupBy("state").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("count").cast("bigint")).alias("total")
    )
    joined = by_state.join(codes, by_state["state"] == codes["code"], "left")
    return joined.groupBy("region").agg(
        F.sum("records").alias("total_records"),
        F.sum("total").alias("total_count"),
        F.count("state").alias("states"),
    )


def fact_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report on the accepted fact rows; raises when there are no rows."""
    codes = read_table(spark, tables_dir, STATE_CODES)
    report = run_checks(
        facts(spark, tables_dir),
        [not_empty(), not_null("state"), not_null("color"), not_null("count"), in_table("state", codes, "code")],
    ).checkpoint(eager=True)
    enforce(report, rules=("not_empty",))
    return report


def state_color_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct states and of distinct colours, null counted as a value."""
    counts = distinct_counts(facts(spark, tables_dir), ["state", "color"])
    pairs = F.array(*[F.struct(F.lit(k).alias("facet"), F.col(k).alias("distinct_values")) for k in ("state", "color")])
    return counts.select(F.inline(pairs))


# --- repeatable loads -------------------------------------------------------------------

BATCH_SCHEMA = "line_no int, state string, color string, count int, batch_id string"


def distinct_lines(lines: DataFrame, file: str = "file_name") -> DataFrame:
    """One row per file and line number.

    Lines are dealt out first: otherwise each reading task sorts all lines it reads to find copies.
    """
    return lines.repartition(file, "line_no").dropDuplicates([file, "line_no"])


def batch_rows(lines: DataFrame) -> DataFrame:
    """Distinct accepted lines, keyed by (batch_id = file_name, line_no)."""
    return accepted_facts(distinct_lines(lines), keep=("file_name", "line_no")).withColumnRenamed("file_name", "batch_id")


def batch_idempotent_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load every file as a batch laid out by batch id; reloading a batch replaces it.

    Prints how many batches and rows were loaded, and the rows of the largest ones.
    """
    table = target or f"{workspace(spark, 'batch_idempotent_load')}/facts_by_batch"
    lines = fact_lines(spark, tables_dir)
    per_batch = load_batches(batch_rows(lines), table, lines.select(F.col("file_name").alias("batch_id")))
    per_batch = per_batch.checkpoint(eager=True)  # one row per batch
    summary = per_batch.agg(F.count(F.lit(1)).alias("batches"), F.sum("rows").alias("rows")).first()
    print(f"loaded {summary.batches} batches with {summary.rows or 0} rows")
    for row in preview(sort_by(per_batch, "rows", ["batch_id"]), 20).collect():
        print(f"{row.batch_id}: {row.rows} rows")
    return read_batches(spark, table, BATCH_SCHEMA).select("batch_id", "line_no", "state", "color", "count")


def merge_state_batches(spark: SparkSession, lines: DataFrame, table: str) -> int:
    """Merge the fact lines of batches not yet applied into the state totals at ``table``.

    A batch is a file name; its distinct accepted lines add to their state's totals.  What
    each batch adds is stored under its id beside the table, in one write; the states whose
    totals differ from the sums there are then upserted.  So applying a batch again changes
    nothing, and a retry after a failure at any point gives the right totals.  Returns the
    number of newly applied batches.
    """
    ledger = f"{table}__batches"
    new = lines.withColumnRenamed("file_name", "batch_id")
    if table_exists(spark, ledger):
        new = new.join(spark.read.parquet(ledger).select("batch_id").distinct(), "batch_id", "left_anti")
    rows = accepted_facts(distinct_lines(new, "batch_id"), keep=("batch_id",))
    added = rows.groupBy("batch_id", "state").agg(
        F.count(F.lit(1)).alias("total_records"), F.sum(F.col("count").cast("bigint")).alias("total_count")
    )
    # a row without records stands for the batch itself, which may have no accepted line
    markers = new.select("batch_id").distinct()
    seen = Observation("applied_batches")
    both = added.unionByName(markers, allowMissingColumns=True)
    both.observe(seen, F.count_if(F.col("total_records").isNull()).alias("batches")).write.mode("append").parquet(ledger)
    totals = spark.read.parquet(ledger).where("total_records is not null").groupBy("state").agg(
        F.sum("total_records").alias("total_records"), F.sum("total_count").alias("total_count"), F.count(F.lit(1)).alias("batches")
    )
    known = current_version(spark, table) is not None
    upsert(spark, table, totals.exceptAll(read_upserted(spark, table).select(totals.columns)) if known else totals, ["state"])
    return int(seen.get.get("batches", 0))


def state_totals_merge(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge all files into the published state totals, then apply them again (a no-op)."""
    table = target or f"{workspace(spark, 'state_totals_merge')}/state_totals"
    lines = fact_lines(spark, tables_dir)
    applied = merge_state_batches(spark, lines, table)
    again = merge_state_batches(spark, lines, table)
    print(f"applied {applied} batches, {again} on the repeat")
    return read_upserted(spark, table)


# --- publishing -------------------------------------------------------------------------


def bulk_ndjson_export(spark: SparkSession, tables_dir: str, chunk_size: int = 1000, target: str | None = None) -> DataFrame:
    """Accepted facts as bulk-index NDJSON files (action line, source line), ``chunk_size``
    documents per file; returns the (action, source) pairs read back from the files."""
    path = target or f"{workspace(spark, 'bulk_ndjson_export')}/bulk"
    export_bulk(bulk_actions(facts(spark, tables_dir), "mm_dataset", ["state", "color", "count"]), path, chunk_size)
    return read_bulk(spark, path)


def partitioned_state_write(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write facts in one folder per state, then rows and total per state partition."""
    path = target or f"{workspace(spark, 'partitioned_state_write')}/facts_by_state"
    # folders can't tell an empty value from null, so each state's folder name starts with a mark
    keyed = facts(spark, tables_dir).select("color", "count", F.concat(F.lit("="), "state").alias("state_key"))
    write_partitioned(keyed, path, "state_key")
    back = spark.read.schema("color string, count int, state_key string").parquet(path).withColumn("state", F.expr("substring(state_key, 2)"))
    return back.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("count").cast("bigint")).alias("total_count")
    )


def object_store_roundtrip(spark: SparkSession, tables_dir: str, uri: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Publish the raw lines under ``uri`` and read them back with the same schema."""
    uri = uri or f"{workspace(spark, 'object_store_roundtrip')}/mm_dataset"
    lines = fact_lines(spark, tables_dir)
    write_dataset(lines, uri, fmt)
    return read_dataset(spark, uri, fmt, schema=lines.schema).select(*lines.columns)


DERBY_URL = "jdbc:derby:memory:facetflow;create=true"


def color_totals(accepted: DataFrame) -> DataFrame:
    return totals(accepted, "color", "count", avg=False)


def jdbc_roundtrip(
    spark: SparkSession, tables_dir: str, url: str = DERBY_URL, table: str = "COLOR_TOTALS", partitions: int = 4
) -> DataFrame:
    """Overwrite a warehouse table with the colour totals and read it back in parallel
    ranges of total_records."""
    written = color_totals(facts(spark, tables_dir))
    checkpoint_dir(spark)
    written = written.checkpoint(eager=True)
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"} if url.startswith("jdbc:derby") else {}
    write_jdbc(written, url, table, mode="overwrite", **props)
    bounds = written.agg(F.min("total_records"), F.max("total_records")).first()
    lower, upper = int(bounds[0] or 0), int(bounds[1] or 0) + 1
    back = read_jdbc(spark, url, table, "total_records", lower, upper, partitions, **props)
    return back.select(
        F.col("color").cast("string"), F.col("total_records").cast("bigint"), F.col("total_count").cast("bigint")
    )


# --- reference SQL (DuckDB, tables as views under their names) -------------------------------

# Accepted fact lines: the count cell trimmed of spaces must be an optional sign and ASCII
# digits within 32 bits, or blank.
FACTS_SQL = """
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(count_raw), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(count_raw) AS INTEGER) END AS parsed_count
  FROM mm_rows
), facts AS (
  SELECT file_name, line_no, state, color, parsed_count AS "count"
  FROM parsed WHERE count_raw IS NULL OR trim(count_raw) = '' OR parsed_count IS NOT NULL
)
"""

CATEGORY_COUNTS_SQL = "SELECT color, count(*) AS records FROM mm_rows GROUP BY color"

UNKNOWN_STATES_SQL = """
SELECT state, count(*) AS rows FROM mm_rows
WHERE state IS NOT NULL AND state NOT IN (SELECT code FROM state_codes)
GROUP BY state
"""

STATE_REGION_TOTALS_SQL = FACTS_SQL + """
SELECT s.region, count(*) AS total_records, CAST(sum(f."count") AS BIGINT) AS total_count,
       count(DISTINCT f.state) AS states
FROM facts f LEFT JOIN state_codes s ON f.state = s.code
GROUP BY s.region
"""

TYPED_FACETS_SQL = FACTS_SQL + """
, buckets AS (
  SELECT 'state' AS facet, state AS value, count(*) AS doc_count FROM facts WHERE state IS NOT NULL GROUP BY state
  UNION ALL
  SELECT 'color', color, count(*) FROM facts WHERE color IS NOT NULL GROUP BY color
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY facet ORDER BY doc_count DESC, value) AS INTEGER) AS rank FROM buckets
)
SELECT facet, value, doc_count, rank FROM ranked WHERE rank <= 5
"""

KEYWORD_FILTER_FACETS_SQL = FACTS_SQL + """
, kept AS (SELECT * FROM facts WHERE state = 'CA'),
buckets AS (SELECT color, count(*) AS doc_count FROM kept WHERE color IS NOT NULL GROUP BY color),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY doc_count DESC, color) AS INTEGER) AS rank FROM buckets)
SELECT rank, color, doc_count, (SELECT count(*) FROM kept) AS hits FROM ranked WHERE rank <= 5
"""

TOTALS_SQL = FACTS_SQL + """
, totals AS (
  SELECT 'state' AS facet, state AS key, count(*) AS total_records, CAST(sum("count") AS BIGINT) AS total_count,
         avg("count") AS avg_count FROM facts GROUP BY state
  UNION ALL
  SELECT 'color', color, count(*), CAST(sum("count") AS BIGINT), NULL FROM facts GROUP BY color
)
"""

RANKED_REPORT_SQL = TOTALS_SQL + """
, ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY facet ORDER BY total_count DESC NULLS LAST, key ASC NULLS LAST)
                 AS INTEGER) AS position FROM totals
)
SELECT facet, position, key, total_records, total_count,
       CASE WHEN total_count IS NOT NULL THEN format('{:,}', total_count) END AS total_count_text,
       CASE WHEN facet = 'state' AND avg_count IS NOT NULL THEN format('{:,.2f}', avg_count) END AS avg_text
FROM ranked WHERE (facet = 'state' AND position <= 5) OR (facet = 'color' AND position <= 10)
"""

COLOR_TOTALS_SQL = TOTALS_SQL + """
SELECT key AS color, total_records, total_count FROM totals WHERE facet = 'color'
"""

STATE_TOTALS_SQL = TOTALS_SQL + """
SELECT key AS state, total_records, total_count, avg_count FROM totals WHERE facet = 'state'
"""

FACT_QUALITY_CHECKS_SQL = FACTS_SQL + """
, c AS (
  SELECT count(*) AS checked, count(*) FILTER (WHERE state IS NULL) AS ns, count(*) FILTER (WHERE color IS NULL) AS nc,
         count(*) FILTER (WHERE "count" IS NULL) AS nn,
         count(*) FILTER (WHERE state IS NOT NULL AND state NOT IN (SELECT code FROM state_codes)) AS bad
  FROM facts
)
SELECT rule, "column", checked, failing, failing = 0 AS passed FROM (
  SELECT 'not_empty' AS rule, CAST(NULL AS VARCHAR) AS "column", checked,
         CAST(CASE WHEN checked = 0 THEN 1 ELSE 0 END AS BIGINT) AS failing FROM c
  UNION ALL SELECT 'not_null', 'state', checked, ns FROM c
  UNION ALL SELECT 'not_null', 'color', checked, nc FROM c
  UNION ALL SELECT 'not_null', 'count', checked, nn FROM c
  UNION ALL SELECT 'allowed_values', 'state', checked, bad FROM c
)
"""

DISTINCT_FACTS_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM mm_rows),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(count_raw), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(count_raw) AS INTEGER) END AS parsed_count
  FROM lines
), facts AS (
  SELECT file_name, line_no, state, color, parsed_count AS "count"
  FROM parsed WHERE count_raw IS NULL OR trim(count_raw) = '' OR parsed_count IS NOT NULL
)
"""

BATCH_IDEMPOTENT_LOAD_SQL = DISTINCT_FACTS_SQL + """
SELECT file_name AS batch_id, line_no, state, color, "count" FROM facts
"""

STATE_TOTALS_MERGE_SQL = DISTINCT_FACTS_SQL + """
SELECT state, count(*) AS total_records, CAST(sum("count") AS BIGINT) AS total_count,
       count(DISTINCT file_name) AS batches
FROM facts GROUP BY state
"""

PARTITIONED_STATE_WRITE_SQL = FACTS_SQL + """
SELECT state, count(*) AS rows, CAST(sum("count") AS BIGINT) AS total_count FROM facts GROUP BY state
"""

OBJECT_STORE_ROUNDTRIP_SQL = "SELECT file_name, line_no, state, color, count_raw FROM mm_rows"

CSV_DROP_FOLDER_SQL = FACTS_SQL + """
SELECT file_name AS file, state, color, "count" FROM facts
"""

BULK_NDJSON_EXPORT_SQL = FACTS_SQL + """
SELECT '{"index":{"_index":"mm_dataset"}}' AS action,
       CAST(json_object('state', state, 'color', color, 'count', "count") AS VARCHAR) AS source
FROM facts
"""

VERIFY_PUBLISHED_SQL = TOTALS_SQL + """
SELECT facet, count(*) AS documents,
       list(key ORDER BY total_count DESC NULLS LAST, key ASC NULLS LAST)[1:3] AS top3,
       CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra, true AS matches
FROM totals GROUP BY facet
"""
