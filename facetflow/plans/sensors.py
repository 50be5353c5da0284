"""Jobs over the sensor topic (table ``sensor_messages``) and the device registry (``devices``).

Messages are decoded once per job from the topic's raw bytes; see
:func:`facetflow.sources.messages.decode_readings` for the rules.  Device ``1000001``
alone sends a large share of readings, so every per-device aggregate relies on partial
aggregation before the shuffle, and joins to the registry happen after aggregation or
against a registry whose size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from facetflow.functions import parsing as P
from facetflow.functions.parsing import utc_day
from facetflow.operators.timeseries import band_alerts, geo_grid as grid, hourly_series, lateness, time_buckets
from facetflow.session import checkpoint_dir, workspace
from facetflow.sinks.tables import append
from facetflow.sources.messages import (
    READING_COLUMNS,
    decode_readings,
    decode_simple,
    message_text,
    read_messages,
    readings,
    to_messages,
    write_messages,
)
from facetflow.sources.tables import read_table, table_path

TOPIC_TABLE = "sensor_messages"
DEVICES = "devices"


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, TOPIC_TABLE))


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings(topic_messages(spark, tables_dir))


def split_messages(spark: SparkSession, messages: DataFrame, readings_path: str, quarantine_path: str) -> dict[str, int]:
    """Write decoded readings and quarantined messages (with reason) to their tables and
    return read, decoded and quarantined counts."""
    checkpoint_dir(spark)
    decoded = decode_readings(messages).checkpoint(eager=True)
    n_ok = append(decoded.where(F.col("_reason").isNull()).select(*READING_COLUMNS), readings_path, "readings")
    n_bad = append(
        decoded.where(F.col("_reason").isNotNull()).select(
            "topic", "partition", "offset", "value", F.col("_reason").alias("reason")
        ),
        quarantine_path,
        "quarantine",
    )
    print(f"read {n_ok + n_bad} messages, decoded {n_ok}, quarantined {n_bad}")
    return {"read": n_ok + n_bad, "decoded": n_ok, "quarantined": n_bad}


def sensor_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings (written to a table, undecodable messages to a quarantine)."""
    work = workspace(spark, "sensor_decode_quarantine")
    split_messages(spark, topic_messages(spark, tables_dir), f"{work}/readings", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/readings").select(*READING_COLUMNS)


def sensor_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per distinct (key bytes, value bytes) message, the one at the smallest
    (topic, partition, offset), with the number of copies."""
    r = decode_readings(topic_messages(spark, tables_dir)).where(F.col("_reason").isNull())
    first = F.min(F.struct("topic", "partition", "offset", "device_id", "temperature", "event_ts"))
    groups = r.groupBy("key", "value").agg(first.alias("m"), F.count(F.lit(1)).alias("copies"))
    return groups.select("m.topic", "m.partition", "m.offset", "m.device_id", "m.temperature", "m.event_ts", "copies")


def sensor_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean temperature per device, gaps of less than a day filled in; retries count once."""
    return hourly_series(sensor_message_dedup(spark, tables_dir), "device_id", "event_ts", "temperature")


def topic_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages, JSON objects in UTF-8, other, distinct partitions, first and last broker time."""
    is_object = P.is_json_object(P.parse_json(message_text(F.col("value"))))
    messages = topic_messages(spark, tables_dir).select("topic", "partition", "timestamp", is_object.cast("int").alias("is_object"))
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("is_object").alias("json_objects"),
        F.sum(1 - F.col("is_object")).alias("other"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def device_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device seen in readings: count, min/mean/max temperature, latest reading and site."""
    r = sensor_readings(spark, tables_dir)
    latest_order = F.when(F.col("event_ts").isNotNull(), F.struct("event_ts", "broker_ts", "offset"))
    stats = r.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temp"),
        F.avg("temperature").alias("mean_temp"),
        F.max("temperature").alias("max_temp"),
        F.max("event_ts").alias("latest_ts"),
        F.max_by("temperature", latest_order).alias("latest_temp"),
    )
    sites = read_table(spark, tables_dir, DEVICES).select("device_id", "site")
    return stats.join(sites, "device_id", "left").select(
        "device_id", "site", "readings", "min_temp", "mean_temp", "max_temp", "latest_ts", "latest_temp"
    )


def device_site_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and mean temperature per site and UTC day; unregistered devices have no site."""
    r = sensor_readings(spark, tables_dir).where(F.col("event_ts").isNotNull())
    daily = r.groupBy("device_id", utc_day(F.col("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("total"), F.count("temperature").alias("measured")
    )
    sites = read_table(spark, tables_dir, DEVICES).select("device_id", "site")
    return daily.join(sites, "device_id", "left").groupBy("site", "day").agg(
        F.sum("readings").alias("readings"), F.try_divide(F.sum("total"), F.sum("measured")).alias("mean_temp")
    )


def outages(readings_df: DataFrame, devices: DataFrame) -> DataFrame:
    """Times of more than 24 hours without a reading, for each row of ``devices`` (device_id, site).

    The last outage runs to the latest reading of any device; a device never heard from
    has one without times.  Readings of one UTC day are never that far apart, so each day's
    first and last are enough, which also spreads a device with very many readings.
    """
    checkpoint_dir(readings_df.sparkSession)
    seen = readings_df.where(F.col("event_ts").isNotNull())
    daily = seen.groupBy("device_id", utc_day(F.col("event_ts")).alias("day")).agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last_seen")).checkpoint()
    until = daily.agg(F.max(F.unix_micros("last_seen"))).first()[0]
    after = daily.select("device_id", "last_seen", F.lead("first").over(Window.partitionBy("device_id").orderBy("day")).alias("next_seen"))
    silent = F.coalesce(F.unix_micros("next_seen"), F.lit(until).cast("bigint")) - F.unix_micros("last_seen")
    found = devices.join(after, "device_id", "left").withColumn("hours", silent / F.lit(3_600_000_000.0))
    return found.where(F.col("last_seen").isNull() | (silent > 86_400_000_000)).select("device_id", "site", "last_seen", "next_seen", "hours")


def sensor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each active registered device was silent for more than a day."""
    active = read_table(spark, tables_dir, DEVICES).where("active").select("device_id", "site")
    return outages(sensor_readings(spark, tables_dir), active)


ALERT_COLUMNS = ["topic", "partition", "offset", "device_id", "event_ts", "temperature", "low_c", "high_c", "side"]


def device_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DEVICES).select("device_id", "low_c", "high_c")


def threshold_alerts_of(readings_df: DataFrame, bands: DataFrame) -> DataFrame:
    """Readings outside their device's band; the same expression serves batch and stream."""
    return band_alerts(readings_df, bands, "temperature", "low_c", "high_c", "device_id").select(*ALERT_COLUMNS)


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    bands = device_bands(spark, tables_dir)
    return threshold_alerts_of(sensor_readings(spark, tables_dir), bands)


def sensor_daily_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and max temperature per device and UTC day of event time."""
    return time_buckets(sensor_readings(spark, tables_dir), "device_id", "event_ts", "temperature", "1 day")


def sensor_sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and max per device over one-day windows starting every six hours."""
    return time_buckets(
        sensor_readings(spark, tables_dir), "device_id", "event_ts", "temperature", "1 day", "6 hours"
    )


def geo_grid(spark: SparkSession, tables_dir: str, cell_deg: float = 10.0) -> DataFrame:
    """Readings, devices and mean temperature per 10-degree cell."""
    return grid(sensor_readings(spark, tables_dir), "lat", "lon", "temperature", "device_id", cell_deg)


def daily_active_devices_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact readings and HyperLogLog++ estimate of distinct devices per UTC day."""
    r = sensor_readings(spark, tables_dir).where(F.col("event_ts").isNotNull())
    return r.groupBy(utc_day(F.col("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("device_id", rsd).cast("bigint").alias("active_devices"),
    )


def late_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: readings that reached the topic more than an hour after they were taken."""
    return lateness(sensor_readings(spark, tables_dir), "device_id", "event_ts", "broker_ts").select(
        "device_id", "late", "readings", "max_delay_seconds"
    )


class MalformedMessage(ValueError):
    """A topic held a message that is not a JSON object and no reject output was asked for."""


def sensor_topic_roundtrip(
    spark: SparkSession, tables_dir: str, out_topic: str = "iot.readings.decoded", rejects: bool = True
) -> DataFrame:
    """Decode the topic, write decoded readings back as JSON messages to ``out_topic``, read
    that topic from the earliest offset and report message counts per topic.

    Fails on a malformed message unless ``rejects`` is set, in which case malformed
    messages go to a reject output.  Returns the decoded input messages.
    """
    work = workspace(spark, "sensor_topic_roundtrip")
    checkpoint_dir(spark)
    decoded = decode_simple(topic_messages(spark, tables_dir)).checkpoint(eager=True)
    bad = Observation("malformed")
    good = decoded.observe(bad, F.count_if("malformed").alias("n"))
    if rejects:
        append(decoded.where("malformed"), f"{work}/rejects", "rejects")
    write_messages(
        to_messages(good.where(~F.col("malformed")), out_topic, ["id", "name", "temperature"], key="id"),
        f"{work}/topic",
    )
    if not rejects and bad.get.get("n", 0):
        raise MalformedMessage(f"{bad.get['n']} malformed messages on the topic")
    back = read_messages(spark, f"{work}/topic")
    for row in back.groupBy("topic").count().collect():
        print(f"topic {row['topic']}: {row['count']} messages")
    return decoded



# --- reference SQL (DuckDB) --------------------------------------------------------------

# Decoded readings: JSON objects with a JSON-integer id; numbers only for temperature, lat
# and lon; ts as ISO-8601 text or epoch milliseconds.
READINGS_SQL = r"""
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts, "key", "value", decode("value") AS txt FROM sensor_messages
), j AS (
  SELECT *, CASE WHEN json_valid(txt) THEN CAST(txt AS JSON) END AS doc FROM m
), decoded AS (
  SELECT topic, "partition", "offset", broker_ts, "key", "value",
    CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) END AS device_id,
    CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS name,
    CASE WHEN json_type(doc, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(doc, '$.temperature') AS DOUBLE) END AS temperature,
    CASE WHEN json_type(doc, '$.ts') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(doc, '$.ts'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?')
           THEN TRY_CAST(json_extract_string(doc, '$.ts') AS TIMESTAMPTZ)
         WHEN json_type(doc, '$.ts') IN ('BIGINT', 'UBIGINT') THEN make_timestamptz(CAST(json_extract_string(doc, '$.ts') AS BIGINT) * 1000)
    END AS event_ts,
    CASE WHEN json_type(doc, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(doc, '$.lat') AS DOUBLE) END AS lat,
    CASE WHEN json_type(doc, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(doc, '$.lon') AS DOUBLE) END AS lon
  FROM j WHERE json_type(doc) = 'OBJECT'
), readings AS (SELECT * FROM decoded WHERE device_id IS NOT NULL)
"""

SENSOR_DECODE_QUARANTINE_SQL = READINGS_SQL + """
SELECT topic, "partition", "offset", broker_ts, device_id, name, temperature, event_ts, lat, lon FROM readings
"""

DEVICE_STATS_SQL = READINGS_SQL + """
, latest AS (
  SELECT device_id, temperature AS latest_temp FROM readings WHERE event_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC, broker_ts DESC, "offset" DESC) = 1
), stats AS (
  SELECT device_id, count(*) AS readings, min(temperature) AS min_temp, avg(temperature) AS mean_temp,
         max(temperature) AS max_temp, max(event_ts) AS latest_ts
  FROM readings GROUP BY device_id
)
SELECT s.device_id, d.site, s.readings, s.min_temp, s.mean_temp, s.max_temp, s.latest_ts, l.latest_temp
FROM stats s LEFT JOIN latest l USING (device_id) LEFT JOIN devices d USING (device_id)
"""

THRESHOLD_ALERTS_SQL = READINGS_SQL + """
, a AS (
  SELECT r.topic, r."partition", r."offset", r.device_id, r.event_ts, r.temperature, d.low_c, d.high_c,
         CASE WHEN r.temperature < d.low_c THEN 'low' WHEN r.temperature > d.high_c THEN 'high' END AS side
  FROM readings r JOIN devices d USING (device_id) WHERE r.temperature IS NOT NULL
)
SELECT * FROM a WHERE side IS NOT NULL
"""

SENSOR_DAILY_WINDOWS_SQL = READINGS_SQL + """
SELECT device_id, date_trunc('day', event_ts) AS window_start, date_trunc('day', event_ts) + INTERVAL 1 DAY AS window_end,
       count(*) AS readings, avg(temperature) AS mean_temp, max(temperature) AS max_temp
FROM readings WHERE event_ts IS NOT NULL GROUP BY device_id, 2, 3
"""

SENSOR_SLIDING_WINDOWS_SQL = READINGS_SQL + """
, w AS (
  SELECT device_id, temperature,
         to_timestamp(floor(epoch(event_ts) / 21600) * 21600 - k * 21600) AS window_start
  FROM readings, range(4) t(k) WHERE event_ts IS NOT NULL
)
SELECT device_id, window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS readings,
       avg(temperature) AS mean_temp, max(temperature) AS max_temp
FROM w GROUP BY device_id, window_start
"""

GEO_GRID_SQL = READINGS_SQL + """
SELECT floor(lat / 10) * 10 AS lat_cell, floor(lon / 10) * 10 AS lon_cell, count(*) AS readings,
       count(DISTINCT device_id) AS devices, avg(temperature) AS mean_temp
FROM readings WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
"""

LATE_SENSOR_READINGS_SQL = READINGS_SQL + """
SELECT device_id, count(*) FILTER (WHERE epoch_us(broker_ts) - epoch_us(event_ts) > 3600000000) AS late,
       count(*) AS readings, max((epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6) AS max_delay_seconds
FROM readings WHERE event_ts IS NOT NULL GROUP BY device_id
HAVING count(*) FILTER (WHERE epoch_us(broker_ts) - epoch_us(event_ts) > 3600000000) > 0
"""

SENSOR_MESSAGE_DEDUP_SQL = READINGS_SQL + """
SELECT topic, "partition", "offset", device_id, temperature, event_ts,
       count(*) OVER (PARTITION BY "key", "value") AS copies
FROM readings
QUALIFY row_number() OVER (PARTITION BY "key", "value" ORDER BY topic, "partition", "offset") = 1
"""

DEVICE_LATEST_SQL = READINGS_SQL + """
SELECT device_id, event_ts, temperature, broker_ts, topic, "partition", "offset",
       count(*) OVER (PARTITION BY device_id) AS readings
FROM readings WHERE event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id
                           ORDER BY event_ts DESC, broker_ts DESC, topic DESC, "partition" DESC, "offset" DESC) = 1
"""

TOPIC_MESSAGE_COUNTS_SQL = """
WITH m AS (SELECT *, decode("value") AS txt FROM sensor_messages),
k AS (SELECT *, CASE WHEN json_valid(txt) THEN json_type(CAST(txt AS JSON)) = 'OBJECT' ELSE false END AS is_obj FROM m)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE is_obj) AS json_objects,
       count(*) FILTER (WHERE NOT is_obj) AS other, count(DISTINCT "partition") AS partitions,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM k GROUP BY topic
"""

SENSOR_STREAM_RESUME_SQL = """SELECT topic, "partition", "offset", "key", "value" FROM sensor_messages"""

# Streaming daily windows: only windows whose end is at or before the final watermark
# (greatest event time minus one hour) are emitted.
SENSOR_STREAM_DAILY_WINDOWS_SQL = READINGS_SQL + """
, w AS (
  SELECT device_id, date_trunc('day', event_ts) AS window_start, date_trunc('day', event_ts) + INTERVAL 1 DAY AS window_end,
         count(*) AS readings, avg(temperature) AS mean_temp, max(temperature) AS max_temp
  FROM readings WHERE event_ts IS NOT NULL GROUP BY device_id, 2, 3
)
SELECT * FROM w WHERE window_end <= (SELECT max(event_ts) - INTERVAL 1 HOUR FROM readings)
"""

SENSOR_TOPIC_ROUNDTRIP_SQL = """
WITH m AS (SELECT topic, "partition", "offset", decode("value") AS txt FROM sensor_messages),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN CAST(txt AS JSON) END AS doc FROM m),
o AS (SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_obj FROM j)
SELECT topic, "partition", "offset",
  CASE WHEN is_obj AND json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) END AS id,
  CASE WHEN is_obj AND json_type(doc, '$.name') = 'VARCHAR' THEN json_extract_string(doc, '$.name') END AS name,
  CASE WHEN is_obj AND json_type(doc, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(doc, '$.temperature') AS DOUBLE) END AS temperature,
  NOT is_obj AS malformed
FROM o
"""

SENSOR_OUTAGES_SQL = READINGS_SQL + """
, r AS (
  SELECT device_id, event_ts AS last_seen, lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS next_seen
  FROM readings WHERE event_ts IS NOT NULL
), g AS (
  SELECT d.device_id, d.site, r.last_seen, r.next_seen,
         (epoch_us(coalesce(r.next_seen, (SELECT max(last_seen) FROM r))) - epoch_us(r.last_seen)) / 3.6e9 AS hours
  FROM devices d LEFT JOIN r USING (device_id) WHERE d.active
)
SELECT * FROM g WHERE last_seen IS NULL OR hours > 24
"""

SENSOR_HOURLY_SERIES_SQL = READINGS_SQL + """
, once AS (
  SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY "key", "value" ORDER BY topic, "partition", "offset") = 1
), h AS (
  SELECT device_id, date_trunc('hour', event_ts) AS hour, count(*) AS readings, avg(temperature) AS mean_temp
  FROM once WHERE event_ts IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
), n AS (
  SELECT *, lead(mean_temp) OVER w AS next_temp, (epoch(lead(hour) OVER w) - epoch(hour)) / 3600 AS gap FROM h WINDOW w AS (PARTITION BY device_id ORDER BY hour)
), s AS (SELECT *, unnest(range(CASE WHEN gap <= 24 THEN CAST(gap AS BIGINT) ELSE 1 END)) AS step FROM n)
SELECT device_id, hour + to_hours(step) AS hour, CASE WHEN step = 0 THEN readings ELSE 0 END AS readings,
       CASE WHEN step = 0 THEN mean_temp ELSE mean_temp + (next_temp - mean_temp) * step / gap END AS mean_temp, step > 0 AS filled
FROM s
"""
