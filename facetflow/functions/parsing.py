"""Strict text and JSON parsing as column expressions (JVM side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional sign then ASCII digits only: rejects '12.7', '1e3', '1_000', 'NaN' and non-ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# ISO-8601 date and time with optional fraction and optional 'Z' or numeric offset.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"
EPOCH_MILLIS_TEXT = r"^[0-9]+\z"


def int32_text(text: Column) -> Column:
    """Parse text as a 32-bit integer after trimming spaces; null when it is not one."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))


#: Types that a column of number texts can get, the narrowest first.
NUMBER_TYPES = ("int", "bigint", "double", "string")


def number_text(text: Column) -> Column:
    """Parse a plain decimal number, with spaces around it or not; null for any other text."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def number_type(text: Column) -> Column:
    """Place in ``NUMBER_TYPES`` of the narrowest type that holds a cell; null for a null cell.

    The largest place of a column's cells is the type of the column.  Integers with spaces
    around them, numbers beyond 64 bits and 'NaN' need a double.
    """
    whole = text.rlike(INTEGER_TEXT)
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(whole & text.try_cast("int").isNotNull(), 0)
        .when(whole & text.try_cast("bigint").isNotNull(), 1)
        .when(number_text(text).isNotNull() | (text == "NaN"), 2)
        .otherwise(3)
    )


def blank(text: Column) -> Column:
    """True for null text or text of spaces only."""
    return text.isNull() | (F.trim(text) == "")


def count_cell(raw: Column) -> tuple[Column, Column]:
    """(value, accepted) for a CSV count cell.

    Accepted: blank (null count), or an optional sign and ASCII digits within 32 bits
    after trimming spaces.  Anything else rejects the line.
    """
    value = int32_text(raw)
    accepted = blank(raw) | value.isNotNull()
    return value, accepted


def count_reject_reason(raw: Column) -> Column:
    """Why a count cell was rejected, or null when it was accepted."""
    trimmed = F.trim(raw)
    return (
        F.when(blank(raw), F.lit(None).cast("string"))
        .when(~trimmed.rlike(INTEGER_TEXT), F.lit("count: not an integer"))
        .when(trimmed.try_cast("int").isNull(), F.lit("count: outside 32 bits"))
    )


def utc_timestamp_text(text: Column) -> Column:
    """ISO-8601 date-time text to a timestamp; text with no zone is read as UTC.

    Independent of the session time zone: a missing zone gets an explicit 'Z'.
    """
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def utc_date_text(text: Column) -> Column:
    """'YYYY-MM-DD' text to midnight UTC of that day."""
    return F.when(text.rlike(ISO_DATE), F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp"))


def decimal_text(text: Column) -> Column:
    """Plain decimal text (outer spaces allowed) to a double; 'NaN', 'n/a', '1,5' give null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


# --- JSON through Spark's VARIANT type -------------------------------------------------


def parse_json(text: Column) -> Column:
    """Text to VARIANT; null unless the whole text is one JSON value.

    The parser stops after the first value.  Text after it breaks an enclosing array or an
    enclosing object, so both have to parse.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(named.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))


def epoch_millis(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp; null beyond the range of timestamps."""
    limit = (2**63 - 1) // 1000
    return F.when(millis.between(-limit, limit), F.timestamp_millis(millis))


def json_type(v: Column) -> Column:
    """Spark's type name for a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>; null when ``v`` is null."""
    return F.schema_of_variant(v)


def json_field(v: Column, name: str) -> Column:
    """A top-level field of a VARIANT object as VARIANT (null when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_json_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_json_integer(v: Column) -> Column:
    """A JSON integer literal within 64 bits (no fraction, no exponent)."""
    return F.coalesce(json_type(v) == "BIGINT", F.lit(False))


def is_json_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(
        (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), F.lit(False)
    )


def is_json_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_json_boolean(v: Column) -> Column:
    return F.coalesce(json_type(v) == "BOOLEAN", F.lit(False))


def is_json_null_or_absent(v: Column) -> Column:
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def json_bigint(v: Column) -> Column:
    return F.when(is_json_integer(v), F.try_variant_get(v, "$", "bigint"))


def json_double(v: Column) -> Column:
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def json_string(v: Column) -> Column:
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))


def json_boolean(v: Column) -> Column:
    return F.when(is_json_boolean(v), F.try_variant_get(v, "$", "boolean"))


def with_json_fields(df: DataFrame, json_text: Column, fields: list[str], prefix: str = "_j") -> DataFrame:
    """Parse ``json_text`` once and add, per field, its VARIANT value (``{prefix}_{f}``) and
    JSON type name (``{prefix}t_{f}``), plus the document's own type (``{prefix}t``).

    Types are computed in their own projection so each is evaluated once per row, not
    once per use.
    """
    doc = parse_json(json_text)
    step = df.withColumn(f"{prefix}_doc", doc)
    step = step.withColumns({f"{prefix}_{f}": json_field(F.col(f"{prefix}_doc"), f) for f in fields})
    types = {f"{prefix}t_{f}": json_type(F.col(f"{prefix}_{f}")) for f in fields}
    types[f"{prefix}t"] = json_type(F.col(f"{prefix}_doc"))
    return step.withColumns(types)


def typed(v: Column, t: Column, kind: str) -> Column:
    """Value of VARIANT ``v`` whose type name is ``t`` when it is a JSON ``kind``
    ('integer', 'number', 'string' or 'boolean'); null otherwise."""
    if kind == "integer":
        return F.when(t == "BIGINT", F.try_variant_get(v, "$", "bigint"))
    if kind == "number":
        ok = (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")
        return F.when(ok, F.try_variant_get(v, "$", "double"))
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
    if kind == "boolean":
        return F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    raise ValueError(kind)
