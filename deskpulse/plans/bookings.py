"""Booking jobs: silver, client features, the revenue fact and its metric queries.

Every job takes a SparkSession and the folder holding the raw tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.money import cents_to_double, clean_double, to_cents
from deskpulse.functions.ordering import last_per_key
from deskpulse.functions.time import parse_iso
from deskpulse.operators import cleaning, features, history, retention, revenue
from deskpulse.session import prepare_session, run_dir, written
from deskpulse.sources import files, schemas
from deskpulse.sources.tables import read_table


def _silver(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return cleaning.clean_bookings(read_table(spark, root, "booking_loads"))


def _fact(spark: SparkSession, root: str, run_date=revenue.DEFAULT_RUN_DATE) -> DataFrame:
    return revenue.booking_revenue_fact(_silver(spark, root), read_table(spark, root, "client_profiles"), run_date)


def bronze_to_silver_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Silver bookings: latest copy per booking across all loads, valid rows, parsed times."""
    return _silver(spark, root)


def silver_bookings_as_of(spark: SparkSession, root: str, as_of_dt: str = "2026-05-31") -> DataFrame:
    """Silver as it stood after load date ``as_of_dt`` (only loads up to it are read)."""
    prepare_session(spark)
    return cleaning.bookings_as_of(read_table(spark, root, "booking_loads"), as_of_dt)


def client_feature_snapshot(spark: SparkSession, root: str, as_of: str = features.DEFAULT_AS_OF) -> DataFrame:
    """Flagship: the four booking features for every registered client, stamped ``as_of``."""
    return features.client_features(_silver(spark, root), read_table(spark, root, "client_profiles"), as_of)


def gold_active_client_features(spark: SparkSession, root: str) -> DataFrame:
    """Features for every client id with clean bookings, profile attributes where known."""
    return features.active_client_features(_silver(spark, root), read_table(spark, root, "client_profiles"))


def trailing_client_features(spark: SparkSession, root: str, as_of: str = features.DEFAULT_AS_OF) -> DataFrame:
    """Client features over bookings created in the 30 days up to ``as_of``."""
    return features.trailing_client_features(_silver(spark, root), read_table(spark, root, "client_profiles"), as_of)


def booking_revenue_fact(spark: SparkSession, root: str, run_date: str = revenue.DEFAULT_RUN_DATE) -> DataFrame:
    """Each clean booking with its client's segment and city, stamped with the run date."""
    return _fact(spark, root, run_date)


def revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and distinct clients per client segment over the revenue fact, as label, value, clients."""
    return revenue.revenue_by_segment(_fact(spark, root))


def segment_drilldown(spark: SparkSession, root: str, segment: str = "corporate") -> DataFrame:
    """Revenue and distinct clients per space within one segment (default corporate)."""
    return revenue.segment_drilldown(_fact(spark, root), segment)


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, booking count and distinct clients per client city over the revenue fact."""
    return revenue.revenue_by_city(_fact(spark, root))


def bookings_by_space_status(spark: SparkSession, root: str) -> DataFrame:
    """Booking count, revenue, mean booking value and distinct clients by space, workplace type and status."""
    return revenue.bookings_by_space_status(_fact(spark, root))


def cancellation_rate_by_segment_city(spark: SparkSession, root: str) -> DataFrame:
    """Share of cancelled bookings and cancelled revenue per client segment and city."""
    return revenue.cancellation_by_segment_city(_fact(spark, root))


def top_spaces_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten spaces with the highest booking revenue, ranked."""
    return revenue.top_spaces_by_revenue(_fact(spark, root), k)


def weekly_revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, bookings and distinct clients per week of booking start and client segment."""
    return revenue.weekly_revenue_by_segment(_silver(spark, root), read_table(spark, root, "client_profiles"))


def booking_metrics_over_time(
    spark: SparkSession, root: str, grain: str = "month", between: tuple[str, str] | None = None
) -> DataFrame:
    """All booking measures per workplace type and ``grain`` of booking start, of all times or those in ``between``."""
    return revenue.metrics_over_time(_silver(spark, root), list(revenue.MEASURES), "start_ts", grain, between, ["workplace_type"])


def booking_demand_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    """Non-cancelled bookings, booked hours and revenue per day of use and workplace type."""
    return revenue.booking_demand_by_day_type(_silver(spark, root))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: mean client booking value, client count, revenue and a bar width relative to the largest mean."""
    return revenue.segment_summary(client_feature_snapshot(spark, root))


def booking_value_quantiles_by_segment(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 booking value per segment (Greenwald-Khanna sketches,
    merged across tasks; rank error at most ``1/accuracy`` of the group size)."""
    fact = _fact(spark, root).where(clean_double("total_price").isNotNull())
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy("segment").agg(F.count(F.lit(1)).alias("bookings"), q.alias("q")).select(
        "segment", "bookings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def booking_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How bookings change status between consecutive daily loads, with transition and booking counts."""
    prepare_session(spark)
    return history.status_transitions(read_table(spark, root, "booking_loads"))


def _latest_booking_events(spark: SparkSession, root: str) -> DataFrame:
    """Per non-NULL event_id, its copy from the latest load (ties by the other columns)."""
    events = read_table(spark, root, "booking_events")
    others = [c for c in events.columns if c not in ("event_id", "dt")]
    return last_per_key(events, ["event_id"], ["dt", *others], drop_null_keys=True)


def booking_event_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each booking API event checked against clean bookings: missing booking, amount or
    status disagreement, else ok. Events without a booking id stay out of the join, where all would meet in one task."""
    prepare_session(spark)
    events = _latest_booking_events(spark, root)
    silver = _silver(spark, root).select(
        F.col("booking_id").alias("_bid"), F.col("total_price").alias("_price"), F.col("status").alias("_status")
    )
    joined = events.where(F.col("booking_id").isNotNull()).join(silver, F.col("booking_id") == F.col("_bid"), "left")
    unnamed = events.where(F.col("booking_id").isNull()).select("event_id", "booking_id", F.lit("missing_booking"))
    amount = clean_double("amount")
    issue = (
        F.when(F.col("_bid").isNull(), F.lit("missing_booking"))
        .when(amount.isNull() | (amount != F.col("_price")), F.lit("amount_mismatch"))
        .when(
            ((F.col("event_type") == "booking_cancelled") & ~F.col("_status").eqNullSafe(F.lit("CANCELLED")))
            | ((F.col("event_type") == "booking_confirmed") & F.col("_status").eqNullSafe(F.lit("CANCELLED"))),
            F.lit("status_mismatch"),
        )
        .otherwise(F.lit("ok"))
    )
    return joined.select("event_id", "booking_id", issue.alias("issue")).union(unnamed)


def daily_booking_event_totals(spark: SparkSession, root: str) -> DataFrame:
    """Confirmations and cancellations per UTC day and type, each event counted once."""
    prepare_session(spark)
    events = _latest_booking_events(spark, root).withColumn("ts", parse_iso("event_ts"))
    rows = events.where(F.col("ts").isNotNull())
    agg = rows.groupBy(F.to_date("ts").alias("day"), "event_type").agg(
        F.count("event_id").alias("events"), F.sum(to_cents("amount")).alias("cents")
    )
    return agg.select("day", "event_type", "events", cents_to_double("cents").alias("amount"))


def client_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of the clients who first booked in a month, the share who book again in each later month."""
    return retention.retention_cohorts(_silver(spark, root))


def workplace_booking_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Double bookings: when two or more live bookings hold the same workplace."""
    return retention.booking_conflicts(_silver(spark, root))


def client_activity_lapse(spark: SparkSession, root: str) -> DataFrame:
    """Registered clients whose trailing bookings fell to zero, with their last active date."""
    prepare_session(spark)
    return retention.activity_lapses(read_table(spark, root, "feature_snapshots"), read_table(spark, root, "client_profiles"))


def silver_lineage_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Build silver, then log per load how many of its rows reached it, were rejected or were superseded.

    The log gets the facts only after silver is written, with the job, its domain, input, output and time.
    """
    prepare_session(spark)
    lake = run_dir(spark, "silver_lineage")
    loads = read_table(spark, root, "booking_loads")
    latest = cleaning.latest_copy_per_booking(loads.select(*schemas.BOOKING_LOAD.fieldNames()))
    latest = written(latest.withColumn("valid", cleaning.valid_booking()), "latest_bookings")
    silver = f"{lake}/silver/bookings"
    cleaning.parse_booking_times(latest.where("valid")).select(*schemas.SILVER_BOOKING.fieldNames()).write.parquet(silver)
    fates = latest.groupBy("dt").agg(
        F.count_if("valid").alias("rows_kept"),
        F.count_if(~F.col("valid")).alias("rows_rejected"),
        F.count_distinct(F.when(F.col("valid"), F.col("client_id"))).alias("clients"),
    )
    kept, rejected = F.coalesce("rows_kept", F.lit(0)), F.coalesce("rows_rejected", F.lit(0))
    facts = loads.groupBy("dt").agg(F.count("*").alias("rows_read")).join(fates, "dt", "left").select(
        "dt", "rows_read", kept.alias("rows_kept"), rejected.alias("rows_rejected"),
        (F.col("rows_read") - kept - rejected).alias("rows_superseded"),
        F.coalesce("clients", F.lit(0)).alias("clients"),
    )
    about = {"job": "bronze_to_silver", "domain": "booking_operations", "input": f"{root}/booking_loads", "output": silver}
    log = f"{lake}/lineage"
    facts.withColumns({k: F.lit(v) for k, v in about.items()} | {"captured_at": F.current_timestamp()}).write.mode("append").parquet(log)
    return spark.read.parquet(log).select(*facts.columns)


def booking_metrics_cube(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The booking measures for every combination of dimensions, stored in ``path`` in place of the last ones."""
    path = path or f"{run_dir(spark, 'metrics_cube')}/booking_metrics"
    cube = revenue.booking_metrics_cube(_fact(spark, root))
    files.write_snapshot(cube, path)
    return spark.read.schema(cube.schema).parquet(path)
