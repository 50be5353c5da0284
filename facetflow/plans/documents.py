"""Jobs over raw NDJSON documents (table ``index_docs``: source_file, line_no, body).

Bodies are meant for the six-type mapping (state keyword, description text, count integer,
avg_value float, created_at date, is_active boolean) but arrive dirty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.functions import parsing as P
from facetflow.functions.parsing import is_json_object, json_field, json_string, parse_json
from facetflow.operators.aggregate import facets
from facetflow.operators.mapping import SIX_TYPE_MAPPING, conform, infer_mapping, mapping_schema
from facetflow.operators.rank import ranked_top_k
from facetflow.operators.search import search, term_frequencies
from facetflow.operators.search_index import add_files, search_index
from facetflow.session import checkpoint_dir, workspace
from facetflow.sinks.tables import append, ensure_table
from facetflow.sources.tables import read_table

DOCS = "index_docs"
ERROR_NAMES = ["_json"] + [name for name, _ in SIX_TYPE_MAPPING]


def raw_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DOCS)


def conformed_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document converted to the six-type mapping, with the fields that did not fit."""
    return conform(raw_docs(spark, tables_dir), "body", keep=("source_file", "line_no"))


def load_conformed(spark: SparkSession, conformed: DataFrame, table: str, rejects: str) -> DataFrame:
    """Create the typed table if absent, append rows with no error to it, write the others
    as rejects with their errors and print the counts; returns the conformed rows."""
    ensure_table(spark, table, mapping_schema(SIX_TYPE_MAPPING))
    names = [name for name, _ in SIX_TYPE_MAPPING]
    checkpoint_dir(spark)
    conformed = conformed.checkpoint(eager=True)
    accepted = append(conformed.where(F.size("errors") == 0).select(*names), table, "accepted_docs")
    rejected = append(conformed.where(F.size("errors") > 0), rejects, "rejected_docs")
    print(f"accepted {accepted} documents, rejected {rejected}")
    return conformed


def conform_six_type_docs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Convert every document to the six-type mapping and store it in the typed table or,
    with the fields that did not fit, among the rejects; returns all converted rows."""
    work = target or workspace(spark, "conform_six_type_docs")
    return load_conformed(spark, conformed_docs(spark, tables_dir), f"{work}/docs", f"{work}/rejects")


def six_type_index_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load conformed documents into the typed table, then its row count and the top-10
    state and is_active facets."""
    work = workspace(spark, "six_type_index_load")
    conform_six_type_docs(spark, tables_dir, work)
    table = spark.read.parquet(f"{work}/docs")
    rows = table.count()
    flags = table.select("state", F.when(F.col("is_active"), "true").when(~F.col("is_active"), "false").alias("is_active"))
    return facets(flags, ["state", "is_active"], 10).select(
        "facet", "rank", "value", "doc_count", F.lit(rows).cast("bigint").alias("table_rows")
    )


def doc_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per failing field (and 'none' for clean rows), with their share of all rows."""
    conformed = conformed_docs(spark, tables_dir)
    labels = F.when(F.size("errors") == 0, F.array(F.lit("none"))).otherwise(F.array_distinct("errors"))
    per_error = conformed.select(F.explode(labels).alias("error"))
    counts = per_error.groupBy("error").agg(F.count(F.lit(1)).alias("rows"))
    total = conformed.count()
    return counts.select("error", "rows", (F.col("rows") / F.lit(total)).alias("share"))


def infer_doc_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field type mapping derived from the documents themselves."""
    return infer_mapping(raw_docs(spark, tables_dir), "body")


def doc_tag_facets(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """The tags found in most documents; a tag counts once per document, a repeated line not again."""
    docs = raw_docs(spark, tables_dir).dropDuplicates(["source_file", "line_no"]).select(parse_json(F.col("body")).alias("doc"))
    tags = F.try_variant_get(json_field(F.col("doc"), "tags"), "$", "array<variant>")
    texts = F.array_distinct(F.array_compact(F.transform(tags, json_string)))
    counts = docs.where(is_json_object(F.col("doc"))).select(F.explode(texts).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("doc_count"))
    best = ranked_top_k(counts, [F.desc("doc_count"), F.asc("tag")], size, name="rank")
    return best.select(F.col("rank").cast("int").alias("rank"), "tag", "doc_count")


def described_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct documents (one per source_file, line_no) that are JSON objects with a
    string description."""
    docs = raw_docs(spark, tables_dir).dropDuplicates(["source_file", "line_no"])
    v = P.parse_json(F.col("body"))
    description = P.json_string(P.json_field(v, "description"))
    return docs.select("source_file", "line_no", F.when(P.is_json_object(v), description).alias("description")).where(
        F.col("description").isNotNull()
    )


def doc_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's lower-case terms with their frequency."""
    return term_frequencies(described_docs(spark, tables_dir), ["source_file", "line_no"], "description")


def doc_text_search(spark: SparkSession, tables_dir: str, query: str = "late delivery refund", size: int = 10) -> DataFrame:
    """BM25 search of document descriptions; top ``size`` with score > 0."""
    docs = described_docs(spark, tables_dir)
    checkpoint_dir(spark)
    docs = docs.checkpoint(eager=True)
    hits = search(docs, "description", query, size, [F.asc("source_file"), F.asc("line_no")])
    return hits.select("rank", "source_file", "line_no", "score")


SEARCHES = ["late delivery refund", "Gateway firmware UPDATE", "damaged shipment, return", "temperature", "candy chocolate coffee"]


def doc_search_index(spark: SparkSession, tables_dir: str, index: str | None = None) -> DataFrame:
    """Put all files of documents into a stored term index and answer the ``SEARCHES`` from it."""
    index = index or f"{workspace(spark, 'doc_search_index')}/index"
    checkpoint_dir(spark)
    docs = described_docs(spark, tables_dir).withColumnRenamed("description", "text").checkpoint()
    add_files(spark, index, docs, delivered=raw_docs(spark, tables_dir))
    return search_index(spark, index, SEARCHES)


# --- reference SQL (DuckDB) --------------------------------------------------------------

# Distinct documents that are JSON objects with a string description, and their terms:
# maximal runs of Unicode letters and digits, lower-cased.
DOC_TERMS_SQL = """
WITH lines AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, body FROM index_docs),
j AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM lines),
docs AS (
  SELECT source_file, line_no, json_extract_string(doc, '$.description') AS description FROM j
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.description') = 'VARCHAR'
),
toks AS (
  SELECT source_file, line_no, list_transform(regexp_extract_all(description, '[\\p{L}\\p{N}]+'), lambda t: lower(t)) AS terms
  FROM docs
)
"""

DOC_TERM_FREQUENCIES_SQL = DOC_TERMS_SQL + """
SELECT source_file, line_no, term, count(*) AS tf FROM (SELECT source_file, line_no, unnest(terms) AS term FROM toks)
GROUP BY ALL
"""

DOC_TEXT_SEARCH_SQL = DOC_TERMS_SQL + """
, q AS (SELECT unnest(['late', 'delivery', 'refund']) AS term),
stats AS (SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM toks),
tf AS (
  SELECT t.source_file, t.line_no, len(t.terms) AS dl, q.term,
         len(list_filter(t.terms, lambda x: x = q.term)) AS tf
  FROM toks t, q
),
df AS (SELECT term, count(*) FILTER (WHERE tf > 0) AS nt FROM tf GROUP BY term),
scored AS (
  SELECT tf.source_file, tf.line_no,
         sum(CASE WHEN tf.tf > 0 THEN ln(1 + (s.n - df.nt + 0.5) / (df.nt + 0.5)) * tf.tf * 2.2
                  / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / s.avgdl)) ELSE 0 END) AS score
  FROM tf JOIN df USING (term), stats s GROUP BY tf.source_file, tf.line_no
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, source_file, line_no) AS INTEGER) AS rank, source_file, line_no, score
FROM scored WHERE score > 0 ORDER BY score DESC, source_file, line_no LIMIT 10
"""

# The five searches, each over all documents, scored as in DOC_TEXT_SEARCH_SQL.
DOC_SEARCH_INDEX_SQL = DOC_TERMS_SQL + """
, searches AS (SELECT unnest(['late delivery refund', 'Gateway firmware UPDATE', 'damaged shipment, return', 'temperature', 'candy chocolate coffee']) AS query),
q AS (SELECT DISTINCT query, unnest(list_transform(regexp_extract_all(query, '[\\p{L}\\p{N}]+'), lambda t: lower(t))) AS term FROM searches),
stats AS (SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM toks),
tf AS (
  SELECT source_file, line_no, dl, term, count(*) AS tf
  FROM (SELECT source_file, line_no, len(terms) AS dl, unnest(terms) AS term FROM toks) GROUP BY ALL
),
df AS (SELECT term, count(*) AS nt FROM tf GROUP BY term),
scored AS (
  SELECT query, source_file, line_no,
         sum(ln(1 + (n - nt + 0.5) / (nt + 0.5)) * tf.tf * 2.2 / (tf.tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
  FROM tf JOIN df USING (term) JOIN q USING (term), stats GROUP BY ALL
)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, source_file, line_no) AS INTEGER) AS rank,
       source_file, line_no, score, count(*) OVER (PARTITION BY query) AS hits
FROM scored QUALIFY rank <= 10
"""

# Six-type conform: per field its JSON type (NULL when absent, 'NULL' for JSON null) and
# value under the mapping; a present, non-null field whose value does not fit is an error.
CONFORM_SQL = """
WITH j AS (
  SELECT source_file, line_no, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM index_docs
), f AS (
  SELECT source_file, line_no, coalesce(json_type(doc) = 'OBJECT', false) AS is_obj,
    json_type(doc, '$.state') AS t_state, json_extract_string(doc, '$.state') AS s_state,
    json_type(doc, '$.description') AS t_description, json_extract_string(doc, '$.description') AS s_description,
    json_type(doc, '$.count') AS t_count, json_extract_string(doc, '$.count') AS s_count,
    json_type(doc, '$.avg_value') AS t_avg_value, json_extract_string(doc, '$.avg_value') AS s_avg_value,
    json_type(doc, '$.created_at') AS t_created_at, json_extract_string(doc, '$.created_at') AS s_created_at,
    json_type(doc, '$.is_active') AS t_is_active, json_extract_string(doc, '$.is_active') AS s_is_active
  FROM j
), v AS (
  SELECT *,
    CASE WHEN t_state = 'VARCHAR' THEN s_state END AS v_state,
    CASE WHEN t_description = 'VARCHAR' THEN s_description END AS v_description,
    CASE WHEN t_count IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_count AS INTEGER)
         WHEN t_count = 'VARCHAR' AND regexp_full_match(trim(s_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(s_count) AS INTEGER)
    END AS v_count,
    CASE WHEN t_avg_value IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_avg_value AS DOUBLE)
         WHEN t_avg_value = 'VARCHAR' AND regexp_full_match(trim(s_avg_value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trim(s_avg_value) AS DOUBLE)
    END AS v_avg_value,
    CASE WHEN t_created_at = 'VARCHAR' AND regexp_full_match(s_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN TRY_CAST(s_created_at || 'T00:00:00Z' AS TIMESTAMPTZ)
         WHEN t_created_at = 'VARCHAR'
              AND regexp_full_match(s_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
           THEN TRY_CAST(CASE WHEN regexp_matches(s_created_at, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN s_created_at
                              ELSE s_created_at || 'Z' END AS TIMESTAMPTZ)
         WHEN t_created_at = 'VARCHAR' AND regexp_full_match(s_created_at, '[0-9]+')
           THEN make_timestamptz(TRY_CAST(s_created_at AS BIGINT) * 1000)
         WHEN t_created_at IN ('BIGINT', 'UBIGINT') THEN make_timestamptz(TRY_CAST(s_created_at AS BIGINT) * 1000)
    END AS v_created_at,
    CASE WHEN t_is_active = 'BOOLEAN' THEN CAST(s_is_active AS BOOLEAN)
         WHEN t_is_active = 'VARCHAR' AND s_is_active IN ('true', 'false') THEN CAST(s_is_active AS BOOLEAN)
    END AS v_is_active
  FROM f
), conformed AS (
  SELECT source_file, line_no,
    CASE WHEN is_obj THEN v_state END AS state, CASE WHEN is_obj THEN v_description END AS description,
    CASE WHEN is_obj THEN v_count END AS "count", CASE WHEN is_obj THEN v_avg_value END AS avg_value,
    CASE WHEN is_obj THEN v_created_at END AS created_at, CASE WHEN is_obj THEN v_is_active END AS is_active,
    CASE WHEN NOT is_obj THEN ['_json'] ELSE list_filter([
      CASE WHEN coalesce(t_state, 'NULL') <> 'NULL' AND v_state IS NULL THEN 'state' END,
      CASE WHEN coalesce(t_description, 'NULL') <> 'NULL' AND v_description IS NULL THEN 'description' END,
      CASE WHEN coalesce(t_count, 'NULL') <> 'NULL' AND v_count IS NULL THEN 'count' END,
      CASE WHEN coalesce(t_avg_value, 'NULL') <> 'NULL' AND v_avg_value IS NULL THEN 'avg_value' END,
      CASE WHEN coalesce(t_created_at, 'NULL') <> 'NULL' AND v_created_at IS NULL THEN 'created_at' END,
      CASE WHEN coalesce(t_is_active, 'NULL') <> 'NULL' AND v_is_active IS NULL THEN 'is_active' END
    ], lambda e: e IS NOT NULL) END AS errors
  FROM v
)
"""

CONFORM_SIX_TYPE_DOCS_SQL = CONFORM_SQL + "SELECT * FROM conformed"

DOC_REJECT_SUMMARY_SQL = CONFORM_SQL + """
, labels AS (
  SELECT unnest(CASE WHEN len(errors) = 0 THEN ['none'] ELSE list_distinct(errors) END) AS error FROM conformed
)
SELECT error, count(*) AS rows, count(*) / (SELECT count(*) FROM conformed) AS share FROM labels GROUP BY error
"""

SIX_TYPE_INDEX_LOAD_SQL = CONFORM_SQL + """
, t AS (SELECT * FROM conformed WHERE len(errors) = 0),
b AS (
  SELECT 'state' AS facet, state AS value, count(*) AS doc_count FROM t WHERE state IS NOT NULL GROUP BY state
  UNION ALL
  SELECT 'is_active', CAST(is_active AS VARCHAR), count(*) FROM t WHERE is_active IS NOT NULL GROUP BY is_active
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY facet ORDER BY doc_count DESC, value) AS INTEGER) AS rank FROM b)
SELECT facet, rank, value, doc_count, (SELECT count(*) FROM t) AS table_rows FROM r WHERE rank <= 10
"""
