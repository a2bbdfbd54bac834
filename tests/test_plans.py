"""Physical plans: everything stays in the JVM, and load-date filters prune partitions."""

from __future__ import annotations

import tempfile

import pytest

from deskpulse.operators.cleaning import bookings_as_of
from deskpulse.plans import bookings, daily, events, features, history, quality
from deskpulse.sources import files, schemas
from deskpulse.sources.tables import read_table
from tests.conftest import data_root

LAZY_JOBS = [
    bookings.bronze_to_silver_bookings, bookings.client_feature_snapshot, bookings.gold_active_client_features,
    bookings.booking_revenue_fact, bookings.revenue_by_segment, bookings.top_spaces_by_revenue,
    bookings.booking_value_quantiles_by_segment, bookings.booking_status_transitions,
    bookings.booking_event_reconciliation, events.workplace_events_decoded, events.deduplicated_workplace_events,
    events.occupancy_sliding_batch, events.late_event_audit, events.workplace_visit_sessions,
    events.zone_capacity_utilization, events.booking_no_shows, events.frequent_event_clients,
    quality.rule_suite_check, quality.feature_contract_check, features.point_in_time_join,
    features.latest_features, history.bronze_retention_split, daily.client_engagement_score_daily,
    daily.occupancy_forecast,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = job(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_as_of_silver_prunes_load_dates(spark):
    base = tempfile.mkdtemp(prefix="deskpulse-prune-")
    files.write_partitions(read_table(spark, data_root("sf0.001"), "booking_loads"), base)
    bronze = files.read_partitioned(spark, base, schemas.BOOKING_LOAD)
    plan = bookings_as_of(bronze, "2026-05-31")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "2026-05-31" in plan


def test_scans_read_only_needed_columns(spark):
    plan = bookings.client_feature_snapshot(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    profile_scan = [line for line in plan.splitlines() if "client_profiles" in line][0]
    assert "registered_at" in profile_scan  # the profile rule orders by it
    decoded = events.workplace_events_decoded(spark, data_root("sf0.001"))
    scan = [line for line in decoded._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line][0]
    assert "msg_key" not in scan and "broker_ts" not in scan


@pytest.mark.parametrize("job", [bookings.client_feature_snapshot, events.occupancy_sliding_batch,
                                 features.point_in_time_join, events.workplace_visit_sessions],
                         ids=lambda j: j.__name__)
def test_partitioning_changes_no_result(spark, job):
    from tests.compare import assert_same_rows

    root = data_root("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = job(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = job(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many)


def test_backfill_reads_times_once_and_lists_days_last(spark):
    """The cost of a backfill must not grow with copies times days: no time is parsed once per use, no client joined per day."""
    root = data_root("sf0.001")
    loads, profiles = read_table(spark, root, "booking_loads"), read_table(spark, root, "client_profiles")
    job = features.trailing_features_by_day(loads, profiles, [f"2026-05-{d:02d}" for d in range(1, 32)])
    plan = job._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("is not an ISO-8601 instant") == 1
    assert "Join Cross" not in plan and "Join Inner" not in plan and "lambda" not in plan
