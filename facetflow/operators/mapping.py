"""Declared mappings for JSON documents: conforming to field types and inferring them.

Documents are parsed once into Spark's VARIANT type; each field is then checked by its
JSON kind (integer, number, string, boolean, null), so ``"12"`` and ``12`` stay apart.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetflow.functions import parsing as P

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

# The six-type mapping: field name and its declared type, in mapping order.
SIX_TYPE_MAPPING = [
    ("state", "keyword"),
    ("description", "text"),
    ("count", "integer"),
    ("avg_value", "float"),
    ("created_at", "date"),
    ("is_active", "boolean"),
]

SPARK_TYPES = {
    "keyword": T.StringType(),
    "text": T.StringType(),
    "integer": T.IntegerType(),
    "float": T.DoubleType(),
    "date": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def mapping_schema(mapping: Sequence[tuple[str, str]]) -> T.StructType:
    return T.StructType(
        [T.StructField(name, SPARK_TYPES[kind], metadata={"mapping": kind}) for name, kind in mapping]
    )


def _in_int32(x: Column) -> Column:
    return x.between(INT32_MIN, INT32_MAX)


def coerce_field(v: Column, kind: str) -> Column:
    """Value of VARIANT field ``v`` under mapping type ``kind``; null when it does not fit."""
    text = P.json_string(v)
    if kind in ("keyword", "text"):
        return text
    if kind == "integer":
        as_int = P.json_bigint(v)
        from_json = F.when(_in_int32(as_int), as_int.cast("int"))
        return F.coalesce(from_json, P.int32_text(text))
    if kind == "float":
        return F.coalesce(P.json_double(v), P.decimal_text(text))
    if kind == "date":
        millis = F.coalesce(
            P.json_bigint(v), F.when(text.rlike(P.EPOCH_MILLIS_TEXT), text.try_cast("bigint"))
        )
        return F.coalesce(P.utc_date_text(text), P.utc_timestamp_text(text), P.epoch_millis(millis))
    if kind == "boolean":
        return F.coalesce(P.json_boolean(v), F.when(text == "true", True).when(text == "false", False))
    raise ValueError(f"unknown mapping type {kind!r}")


def conform(
    df: DataFrame, json_col: str, mapping: Sequence[tuple[str, str]] = SIX_TYPE_MAPPING, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert a JSON text column to ``mapping``; ``errors`` lists the fields that did not fit.

    Absent or JSON-null fields are null without error.  A body that is not a JSON object
    gives null fields and errors ``['_json']``.  Extra fields are ignored.
    """
    doc = P.parse_json(F.col(json_col))
    parsed = df.select(*keep, doc.alias("_doc"))
    is_obj = P.is_json_object(F.col("_doc"))
    fields, errs = [], []
    for name, kind in mapping:
        v = P.json_field(F.col("_doc"), name)
        value = coerce_field(v, kind)
        bad = ~P.is_json_null_or_absent(v) & value.isNull()
        fields.append(F.when(is_obj, value).cast(SPARK_TYPES[kind]).alias(name))
        errs.append(F.when(bad, F.lit(name)))
    errors = F.when(is_obj, F.array_compact(F.array(*errs))).otherwise(F.array(F.lit("_json")))
    return parsed.select(*keep, *fields, errors.alias("errors"))


#: VARIANT type names and the mapping types they become.  Integers within 64 bits are BIGINT;
#: every DECIMAL is another number, also one like 2.0 that loses its trailing zeros.
TYPE_NAMES = {
    "BIGINT": "bigint", "DECIMAL": "double", "DOUBLE": "double", "FLOAT": "double", "BOOLEAN": "boolean",
    "STRING": "string", "VARIANT": "string", "VOID": "string", "OBJECT": "struct", "ARRAY": "array",
}
#: A field name with its colon, a type name with its precision, or a comma between fields.
TYPE_TOKEN = re.compile(r"(?P<field>`(?:[^`]|``)*`|\w+): |(?P<type>\w+)(?:\(\d+,\d+\))?|, ")


@F.udf(T.StringType())
def mapping_type_name(spark_type: str) -> str:
    """A VARIANT type in mapping terms.  Types are read token by token, so field names stay as they are."""

    def token(found: re.Match) -> str:
        if found["field"]:
            return found["field"] + ":"
        return TYPE_NAMES.get(found["type"], found["type"]) if found["type"] else ","

    return TYPE_TOKEN.sub(token, spark_type)


def infer_mapping(df: DataFrame, json_col: str) -> DataFrame:
    """Field type mapping of JSON object documents that arrive with no declared mapping.

    One row per top-level field: field, field_type, docs (documents with the field) and
    non_null.  Types merge by Spark's VARIANT schema merge, with every mix of kinds that no
    narrower type holds read as string.  Non-object bodies are skipped.
    """
    doc = P.parse_json(F.col(json_col))
    objects = df.select(doc.alias("_doc")).where(P.is_json_object(F.col("_doc")))
    fields = objects.select(
        F.explode(F.try_variant_get(F.col("_doc"), "$", "map<string,variant>")).alias("field", "value")
    )
    merged = fields.groupBy("field").agg(
        F.schema_of_variant_agg("value").alias("_t"),
        F.count(F.lit(1)).alias("docs"),
        F.count_if(~F.is_variant_null("value")).alias("non_null"),
    )
    return merged.select("field", mapping_type_name(F.col("_t")).alias("field_type"), "docs", "non_null")
