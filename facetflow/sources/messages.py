"""Message topics: encoding rows as UTF-8 JSON messages, reading topics, decoding readings.

A topic is read with the Kafka source in production (``format("kafka")``) or, without a
broker, from a folder of Parquet files holding Kafka's columns (topic, partition, offset,
timestamp, key, value).  Decoding is the same either way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetflow.functions import parsing as P

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
MESSAGE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """Every message of a topic from the earliest offset (a bounded batch read).

    ``fmt="kafka"`` reads a broker topic (``source`` is the topic, options carry
    ``kafka.bootstrap.servers``); otherwise ``source`` is a folder or file of messages.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("subscribe", source).option("startingOffsets", "earliest")
        return reader.options(**options).load().select(*MESSAGE_COLUMNS)
    return spark.read.schema(MESSAGE_SCHEMA).format(fmt).options(**options).load(source)


def to_messages(df: DataFrame, topic: str, fields: Sequence[str], key: str | None = None, codec: str = "json") -> DataFrame:
    """Rows as messages: UTF-8 JSON objects of ``fields`` (nulls written as null), or the
    text of a single field when ``codec="text"``."""
    if codec == "json":
        value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    elif codec == "text":
        value = F.col(fields[0]).cast("string")
    else:
        raise ValueError(f"unknown codec {codec!r}")
    key_col = F.encode(F.col(key).cast("string"), "UTF-8") if key else F.lit(None).cast("binary")
    return df.select(F.lit(topic).alias("topic"), key_col.alias("key"), F.encode(value, "UTF-8").alias("value"))


def write_messages(messages: DataFrame, sink: str, fmt: str = "parquet", partitions: int = 1, **options) -> None:
    """Append messages to a topic.

    With ``fmt="kafka"`` the broker assigns partitions and offsets.  A file topic gets a
    partition from the key hash and increasing offsets within this write.
    """
    if fmt == "kafka":
        messages.select("topic", "key", "value").write.format("kafka").options(**options).save()
        return
    part = F.pmod(F.coalesce(F.xxhash64("key"), F.lit(0)), F.lit(partitions)).cast("int")
    out = messages.select(
        "topic", part.alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), "key", "value",
    )
    out.write.mode("append").format(fmt).options(**options).save(sink)


def message_text(value: Column) -> Column:
    """Message bytes as text; null if they are not UTF-8, so that the message is quarantined."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode sensor messages; adds ``_reason`` (null for a decoded reading).

    A reading is a JSON object with a JSON-integer ``id``.  temperature, lat and lon must
    be JSON numbers (else null); ``ts`` is ISO-8601 text or epoch milliseconds (else null).
    An object that repeats a key is not taken for JSON.

    The decoded columns pass through a one-row array, which keeps later filters above the
    decoding; pushed below it, a filter would parse each message many times.
    """
    fields = ["id", "name", "temperature", "ts", "lat", "lon"]
    j = P.with_json_fields(messages, message_text(F.col("value")), fields)
    v = lambda f: F.col(f"_j_{f}")
    t = lambda f: F.col(f"_jt_{f}")
    device = P.typed(v("id"), t("id"), "integer")
    event_ts = F.coalesce(
        P.utc_timestamp_text(P.typed(v("ts"), t("ts"), "string")),
        P.epoch_millis(P.typed(v("ts"), t("ts"), "integer")),
    )
    doc_type = F.col("_jt")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(F.col("_j_doc").isNull(), F.lit("not JSON"))
        .when(~F.coalesce(doc_type.startswith("OBJECT"), F.lit(False)), F.lit("not a JSON object"))
        .when(device.isNull(), F.lit("id is not a JSON integer"))
    )
    decoded = j.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"), "key", "value",
        device.alias("device_id"),
        P.typed(v("name"), t("name"), "string").alias("name"),
        P.typed(v("temperature"), t("temperature"), "number").alias("temperature"),
        event_ts.alias("event_ts"),
        P.typed(v("lat"), t("lat"), "number").alias("lat"),
        P.typed(v("lon"), t("lon"), "number").alias("lon"),
        reason.alias("_reason"),
    )
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


READING_COLUMNS = [
    "topic", "partition", "offset", "broker_ts", "device_id", "name", "temperature", "event_ts", "lat", "lon",
]


def readings(messages: DataFrame) -> DataFrame:
    """Decoded readings only, one per decodable message (repeats kept)."""
    return decode_readings(messages).where(F.col("_reason").isNull()).select(*READING_COLUMNS)


def quarantine(messages: DataFrame) -> DataFrame:
    """Undecodable messages with their raw value and the reason."""
    return decode_readings(messages).where(F.col("_reason").isNotNull()).select(
        "topic", "partition", "offset", "value", F.col("_reason").alias("reason")
    )


def decode_simple(messages: DataFrame) -> DataFrame:
    """Lenient decode: id, name, temperature of JSON-object values and a malformed flag for
    any value that is not UTF-8 text of a JSON object."""
    j = P.with_json_fields(messages, message_text(F.col("value")), ["id", "name", "temperature"])
    field = lambda name, kind: P.typed(F.col(f"_j_{name}"), F.col(f"_jt_{name}"), kind).alias(name)
    is_object = F.coalesce(F.col("_jt").startswith("OBJECT"), F.lit(False))
    return j.select(
        "topic", "partition", "offset", field("id", "integer"), field("name", "string"), field("temperature", "number"), (~is_object).alias("malformed")
    )
