"""Event-time buckets, grids and lateness for readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetflow.functions.parsing import seconds_between


def time_buckets(
    df: DataFrame, key: str, ts: str, measure: str, width: str = "1 day", slide: str | None = None
) -> DataFrame:
    """Count, mean and max of ``measure`` per ``key`` and epoch-aligned event-time window.

    Windows start at multiples of ``slide`` (or ``width``) since 1970-01-01T00:00Z, so
    daily windows are UTC days.  Works on batch and streaming frames alike.
    """
    win = F.window(F.col(ts), width, slide) if slide else F.window(F.col(ts), width)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.col(key), win.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(measure).alias("mean_temp"),
            F.max(measure).alias("max_temp"),
        )
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "readings", "mean_temp", "max_temp")
    )


def geo_grid(df: DataFrame, lat: str, lon: str, measure: str, device: str, cell_deg: float = 10.0) -> DataFrame:
    """Readings, distinct devices and mean ``measure`` per latitude/longitude cell."""
    cell = F.lit(float(cell_deg))
    return (
        df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .select(
            (F.floor(F.col(lat) / cell) * cell).cast("double").alias("lat_cell"),
            (F.floor(F.col(lon) / cell) * cell).cast("double").alias("lon_cell"),
            device, measure,
        )
        .groupBy("lat_cell", "lon_cell")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct(device).alias("devices"),
             F.avg(measure).alias("mean_temp"))
    )


def lateness(df: DataFrame, key: str, event_ts: str, arrival_ts: str, late_after_s: float = 3600.0) -> DataFrame:
    """Per key with at least one late row: late rows, all rows and the greatest delay (s)."""
    delay = seconds_between(F.col(arrival_ts), F.col(event_ts))
    return (
        df.where(F.col(event_ts).isNotNull())
        .groupBy(key)
        .agg(
            F.count_if(delay > F.lit(late_after_s)).alias("late"),
            F.count(F.lit(1)).alias("readings"),
            F.max(delay).alias("max_delay_seconds"),
        )
        .where(F.col("late") > 0)
    )


def band_alerts(readings: DataFrame, bands: DataFrame, value: str, low: str, high: str, key: str) -> DataFrame:
    """Rows whose ``value`` is below ``low`` or above ``high`` of their key's band, with the
    side breached.  A null bound is never breached; values on a bound are inside.  Keys
    absent from ``bands`` give no alerts.  Stateless, so it runs on streams too."""
    joined = readings.where(F.col(value).isNotNull()).join(bands, key, "inner")
    side = F.when(F.col(value) < F.col(low), F.lit("low")).when(F.col(value) > F.col(high), F.lit("high"))
    return joined.withColumn("side", side).where(F.col("side").isNotNull())


def hourly_series(df: DataFrame, key: str, ts: str, measure: str, longest_gap: int = 24) -> DataFrame:
    """Rows (key, hour, readings, mean_temp, filled): the mean of each UTC hour, short gaps filled in.

    Where two hours with readings start at most ``longest_gap`` hours apart, those between get
    the values of the straight line through both means.  Only hourly means are put in order,
    so a key with very many readings costs no more than its number of hours.
    """
    seconds = F.unix_seconds(ts)
    hours = df.where(F.col(ts).isNotNull() & F.col(measure).isNotNull()).groupBy(key, (seconds - F.pmod(seconds, F.lit(3600))).alias("start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(measure).alias("mean")
    )
    following = F.lead(F.struct("start", "mean")).over(Window.partitionBy(key).orderBy("start"))
    gap = ((F.col("following.start") - F.col("start")) / 3600).cast("int")
    steps = F.when(F.col("gap") <= longest_gap, F.sequence(F.lit(0), F.col("gap") - 1)).otherwise(F.array(F.lit(0)))
    series = hours.withColumn("following", following).withColumn("gap", gap).withColumn("step", F.explode(steps))
    filled = F.col("step") > 0
    line = F.col("mean") + (F.col("following.mean") - F.col("mean")) * F.col("step") / F.col("gap")
    return series.select(
        key, F.timestamp_seconds(F.col("start") + F.col("step") * 3600).alias("hour"), F.when(filled, F.lit(0)).otherwise(F.col("n")).alias("readings"),
        F.when(filled, line).otherwise(F.col("mean")).alias("mean_temp"), filled.alias("filled"),
    )
