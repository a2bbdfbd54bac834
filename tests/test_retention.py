"""Cohorts, lapses, double bookings and load lineage on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskpulse.operators import retention
from deskpulse.plans import bookings
from tests.conftest import data_root


def test_retention_cohorts(spark):
    silver = spark.createDataFrame([
        ("a", "2026-03-31 10:00:00"), ("a", "2026-03-01 10:00:00"), ("a", "2026-05-31 10:00:00"), ("b", "2026-03-05 10:00:00"),
        ("c", "2026-04-30 23:59:59"), ("c", "2026-05-01 00:00:00"), (None, "2026-03-01 10:00:00"), ("d", None),
    ], "client_id string, t string").withColumn("created_at", F.to_timestamp("t"))
    march, april = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
    assert sorted(map(tuple, retention.retention_cohorts(silver).collect())) == [
        (march, 0, 2, 2, 1.0), (march, 2, 2, 1, 0.5), (april, 0, 1, 1, 1.0), (april, 1, 1, 1, 1.0),
    ]


def test_booking_conflicts(spark):
    """Hours of a day: three bookings that overlap in a chain, two that only touch, and rows that don't count."""
    rows = [("w", 8, 10, "ACTIVE"), ("w", 9, 12, None), ("w", 11, 13, "COMPLETED"), ("w", 10, 11, "ACTIVE"), ("w", 13, 14, "ACTIVE"),
            ("w", 9, 12, "CANCELLED"), ("v", 8, 9, "ACTIVE"), ("v", 9, 10, "ACTIVE"), ("v", 9, 9, "ACTIVE"), (None, 8, 20, "ACTIVE"), (None, 8, 20, "ACTIVE")]
    hour = lambda c: F.to_timestamp(F.concat(F.lit("2026-06-01 "), F.col(c), F.lit(":00:00")), "yyyy-MM-dd H:mm:ss")
    silver = spark.createDataFrame(rows, "workplace_id string, s int, e int, status string").withColumns({"start_ts": hour("s"), "end_ts": hour("e")})
    found = retention.booking_conflicts(silver).selectExpr("workplace_id", "hour(conflict_start)", "hour(conflict_end)", "bookings", "max_at_once")
    assert list(map(tuple, found.collect())) == [("w", 9, 12, 4, 2)]


def test_activity_lapses(spark):
    rows = [("a", 2, 1), ("a", 0, 2), ("a", 0, 3), ("b", 1, 1), ("b", 0, 2), ("b", 1, 3), ("c", 0, 1), ("x", 1, 1), ("x", 0, 2), ("d", 1, 1), ("d", None, 2)]
    history = spark.createDataFrame(rows, "client_id string, bookings_30d long, day int")
    history = history.select("client_id", "bookings_30d", F.make_timestamp(F.lit(2026), F.lit(6), "day", F.lit(3), F.lit(0), F.lit(0)).alias("event_timestamp"))
    profiles = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("d",)], "client_id string")
    found = retention.activity_lapses(history.union(history), profiles)
    assert list(map(tuple, found.collect())) == [("a", dt.date(2026, 6, 1), dt.date(2026, 6, 2))]


def test_lineage_adds_up(spark):
    root = data_root("sf0.001")
    totals = bookings.silver_lineage_by_load(spark, root).agg(
        F.sum("rows_read"), F.sum("rows_kept"), F.sum(F.col("rows_kept") + F.col("rows_rejected")), F.min("rows_superseded")
    ).first()
    loads = spark.read.parquet(f"{root}/booking_loads.parquet")
    assert totals[:3] == (loads.count(), bookings.bronze_to_silver_bookings(spark, root).count(), loads.select("booking_id").distinct().count())
    assert totals[3] >= 0
