"""The daily chain and the customer-engagement and forecasting products."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import activity, features, forecast, quality
from deskpulse.operators.history import record_lineage
from deskpulse.operators.cleaning import clean_bookings
from deskpulse.operators.decode import decoded_events
from deskpulse.operators.occupancy import occupancy_by_minute
from deskpulse.operators.profiles import client_attributes
from deskpulse.plans.features import materialize_online
from deskpulse.plans.quality import gate_and_land
from deskpulse.session import run_dir, prepare_session
from deskpulse.sources import files, schemas
from deskpulse.sources.tables import read_table


def run_daily_refresh(
    spark: SparkSession, root: str, lake: str, as_of: str = "2026-06-30 03:00:00", run_id: str | None = None
) -> DataFrame:
    """Gated ingestion -> silver -> client features (gold + offline) -> contract check ->
    materialization, in order. Returns one row per step with its target, rows and outcome.

    Failed loads are reported and kept out of bronze without stopping the chain;
    the contract check reports every metric; materialization merges the newest
    offline rows of the last 7 days into a new online table version. Each step that
    wrote a dataset adds to ``<lake>/lineage`` what it read for it, under ``run_id``.
    """
    prepare_session(spark)
    steps, log, run_id = [], f"{lake}/lineage", run_id or uuid.uuid4().hex
    bronze_b, bronze_e = f"{lake}/bronze/bookings", f"{lake}/bronze/booking_events"
    for name, table, rules, target in (
        ("bookings_raw", "booking_loads", quality.BOOKING_RULES, bronze_b),
        ("booking_events_raw", "booking_events", quality.BOOKING_EVENT_RULES, bronze_e),
    ):
        checks = gate_and_land(
            read_table(spark, root, table), rules, name, target, f"{lake}/reports/{name}", raise_on_failure=False
        )
        loads = checks.select("dt", "load_passed").distinct()
        passed, failed = loads.where("load_passed").count(), loads.where(~F.col("load_passed")).count()
        steps.append(("ingest_" + name, target, passed, failed == 0, f"{passed} loads landed, {failed} failed"))
        record_lineage(log, {table: read_table(spark, root, table)}, target.replace(f"{lake}/", ""), "ingest_" + name, run_id)

    bronze = files.read_partitioned(spark, bronze_b, schemas.BOOKING_LOAD)
    silver_path = f"{lake}/silver/bookings"
    files.write_snapshot(clean_bookings(bronze), silver_path)
    silver = spark.read.parquet(silver_path)
    steps.append(("bronze_to_silver", silver_path, silver.count(), True, "replaced"))
    record_lineage(log, {"bronze/bookings": bronze}, "silver/bookings", "bronze_to_silver", run_id)

    gold, offline = f"{lake}/gold/client_features", f"{lake}/offline/client_features/run={as_of[:10]}"
    profiles = read_table(spark, root, "client_profiles")
    files.write_snapshot(features.client_features(silver, profiles, as_of), gold, offline)
    feats = spark.read.parquet(gold)
    steps.append(("client_features", gold, feats.count(), True, "gold and offline store written"))
    for target in ("gold/client_features", "offline/client_features"):
        record_lineage(log, {"silver/bookings": silver, "client_profiles": profiles}, target, "client_features", run_id)

    now = (_dt.datetime.fromisoformat(as_of) + _dt.timedelta(hours=1)).isoformat(sep=" ")
    contract = quality.contract_metrics(feats, now)
    failing = [r["metric"] for r in contract.where(~F.col("passed")).collect()]
    steps.append(("contract_check", gold, 5, not failing, "failed: " + ",".join(failing) if failing else "all metrics pass"))

    end = _dt.datetime.fromisoformat(as_of)
    snapshots = read_table(spark, root, "feature_snapshots")
    online = materialize_online(
        spark, snapshots.unionByName(feats), [((end - _dt.timedelta(days=7)).isoformat(sep=" "), as_of)], f"{lake}/online/client_features"
    )
    steps.append(("materialize", online, spark.read.parquet(online).count(), True, "online table version written"))
    stores = {"feature_snapshots": snapshots, "offline/client_features": feats}
    record_lineage(log, stores, "online/client_features", "materialize", run_id)
    return spark.createDataFrame(steps, "step string, target string, rows bigint, passed boolean, details string")


def daily_booking_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily chain over the given tables, into a fresh lake folder."""
    return run_daily_refresh(spark, root, run_dir(spark, "daily_refresh"))


def run_lineage(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Run the daily chain and store occupancy from the event topic; return which dataset fed which in this run.

    Each step logs the rows of every source it read in ``<lake>/lineage``, which keeps all runs:
    run_id, job, source, target, rows, captured_at.
    """
    lake, run_id = lake or run_dir(spark, "run_lineage"), uuid.uuid4().hex
    run_daily_refresh(spark, root, lake, run_id=run_id)
    log, messages = f"{lake}/lineage", read_table(spark, root, "event_messages")
    files.write_snapshot(decoded_events(messages), f"{lake}/silver/workplace_events")
    record_lineage(log, {"event_messages": messages}, "silver/workplace_events", "decode_events", run_id)
    events = spark.read.parquet(f"{lake}/silver/workplace_events")
    files.write_snapshot(occupancy_by_minute(events), f"{lake}/serving/space_occupancy_5m")
    record_lineage(log, {"silver/workplace_events": events}, "serving/space_occupancy_5m", "occupancy", run_id)
    return spark.read.parquet(log).where(F.col("run_id") == run_id)


def client_engagement_score_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily engagement score per registered client from check-ins and bookings created."""
    prepare_session(spark)
    daily = activity.client_daily_activity(
        decoded_events(read_table(spark, root, "event_messages")), clean_bookings(read_table(spark, root, "booking_loads"))
    )
    attrs = client_attributes(read_table(spark, root, "client_profiles"))
    return forecast.engagement_scores(daily, attrs)


def occupancy_forecast(
    spark: SparkSession, root: str, train_start: str = "2026-06-01", origin: str = "2026-06-22"
) -> DataFrame:
    """Hourly check-in forecast per space and zone for the week after ``origin``."""
    prepare_session(spark)
    return forecast.forecast_occupancy(
        decoded_events(read_table(spark, root, "event_messages")),
        clean_bookings(read_table(spark, root, "booking_loads")),
        read_table(spark, root, "feature_snapshots"),
        train_start, origin,
    )
