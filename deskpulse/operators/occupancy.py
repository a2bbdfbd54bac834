"""Occupancy aggregates from decoded workplace events.

* ``occupancy_sliding``: 5-minute windows sliding by 1 minute per space and zone;
  each event lies in five windows. Works on batch and streaming DataFrames.
* ``occupancy_by_minute``: one-minute buckets labelled as 5-minute windows.
* ``running_headcount``: net people per zone through each UTC day, by minute.

The space and zone are grouped as decoded (NULL forms its own group, text is
exact). Aggregations are partial before the shuffle, so the busiest zone is
reduced inside each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.events import scaled_pct, zone_label
from deskpulse.functions.time import floor_hour, floor_minute
from deskpulse.session import broadcast_if_small, written
from deskpulse.operators.profiles import zone_capacity

WINDOW = "5 minutes"
SLIDE = "1 minute"


def _measures():
    return [
        F.sum("people_delta").cast("long").alias("people_delta"),
        F.count(F.lit(1)).cast("long").alias("event_count"),
    ]


def occupancy_sliding(events: DataFrame, size: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Net people and event count per sliding window, space and zone (empty windows give no row)."""
    agg = events.groupBy(F.window("ts", size, slide).alias("w"), "space_id", "zone").agg(*_measures())
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "space_id", "zone", "people_delta", "event_count",
    )


def occupancy_by_minute(events: DataFrame) -> DataFrame:
    """Net people and events per minute bucket, space and zone; rows without a space or zone
    are dropped; ``window_end`` is the bucket start + 5 minutes (a label). Sorted."""
    kept = events.where(F.col("space_id").isNotNull() & F.col("zone").isNotNull())
    agg = kept.groupBy(floor_minute("ts").alias("window_start"), "space_id", "zone").agg(*_measures())
    return agg.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
        "space_id", "zone", "people_delta", "event_count",
    ).orderBy("window_start", "space_id", "zone")


def space_summary(minutes: DataFrame) -> DataFrame:
    """Per space and zone: summed net people and events, and a bar width relative to the busiest.

    The sums are written out, so finding the busiest does not read the events again.
    """
    sums = minutes.groupBy("space_id", "zone").agg(
        F.sum("people_delta").cast("long").alias("people_delta"),
        F.sum("event_count").cast("long").alias("event_count"),
    )
    agg = written(sums, "space_totals")
    top = agg.agg(F.max("event_count").alias("_largest"))
    return agg.crossJoin(F.broadcast(top)).select(
        "space_id", "zone", "people_delta", "event_count", scaled_pct("event_count", "_largest").alias("bar_pct")
    )


def utilization_by_space(windows: DataFrame) -> DataFrame:
    """Summed net people and event counts over the sliding windows per space."""
    return windows.groupBy("space_id").agg(
        F.sum("people_delta").cast("long").alias("utilization_delta"),
        F.sum("event_count").cast("long").alias("event_count"),
    )


def hourly_utilization(windows: DataFrame) -> DataFrame:
    """Summed measures per hour of window start, space and zone."""
    return windows.groupBy(floor_hour("window_start").alias("hour"), "space_id", "zone").agg(
        F.sum("people_delta").cast("long").alias("utilization_delta"),
        F.sum("event_count").cast("long").alias("event_count"),
    )


def zone_timeseries(windows: DataFrame) -> DataFrame:
    """``(time, zone, value)``: net people per window start and 'space / zone' label, in time order.

    The label is projected before grouping, so it never shadows the zone column.
    """
    labelled = windows.select(F.col("window_start").alias("time"), zone_label("space_id", "zone").alias("label"), "people_delta")
    return (
        labelled.groupBy("time", "label")
        .agg(F.sum("people_delta").cast("long").alias("value"))
        .select("time", F.col("label").alias("zone"), "value")
        .orderBy("time")
    )


def running_headcount(events: DataFrame) -> DataFrame:
    """Net headcount per (space, zone) at the end of each minute with events, restarting at
    midnight UTC. Minute sums first, then a running sum per zone and day: a window partition
    holds at most 1,440 rows however busy the zone is."""
    kept = events.where(F.col("space_id").isNotNull() & F.col("zone").isNotNull())
    per_minute = kept.groupBy("space_id", "zone", floor_minute("ts").alias("minute")).agg(
        F.sum("people_delta").cast("long").alias("delta")
    )
    w = (
        Window.partitionBy("space_id", "zone", F.to_date("minute"))
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_minute.select("space_id", "zone", "minute", F.sum("delta").over(w).cast("long").alias("headcount"))


def zone_capacity_utilization(headcount: DataFrame, workplaces: DataFrame) -> DataFrame:
    """Daily peak headcount per zone against the zone's seat capacity."""
    peaks = headcount.groupBy("space_id", "zone", F.to_date("minute").alias("day")).agg(
        F.max("headcount").cast("long").alias("peak_headcount")
    )
    seats = broadcast_if_small(zone_capacity(workplaces))
    joined = peaks.join(
        seats.withColumnRenamed("space_id", "_s").withColumnRenamed("zone", "_z"),
        (F.col("space_id") == F.col("_s")) & (F.col("zone") == F.col("_z")),
        "left",
    )
    return joined.select(
        "space_id", "zone", "day", "peak_headcount", "capacity",
        F.when(F.col("capacity") > 0, F.col("peak_headcount") / F.col("capacity").cast("double")).alias("utilization"),
    )


UTILIZATION_MEASURES = {
    "utilization_delta": lambda: F.sum("people_delta").cast("long"),
    "event_count": lambda: F.sum("event_count").cast("long"),
}


def utilization_metrics(windows: DataFrame, measures: list[str], by: list[str], where=None) -> DataFrame:
    """Summed net people and/or event counts over occupancy windows by any of space, zone and
    window start (plain sums: on sliding windows each event counts five times)."""
    if where is not None:
        windows = windows.where(where)
    return windows.groupBy(*by).agg(*[UTILIZATION_MEASURES[m]().alias(m) for m in measures])
