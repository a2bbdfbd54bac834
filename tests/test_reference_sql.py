"""Every job with reference SQL returns the same rows as DuckDB, on clean-ish and odd tables."""

from __future__ import annotations

import pytest

from deskpulse.plans import bookings, daily, events, features, history, quality, streams
from deskpulse.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck
from tests.landing import landed_csv_ingestion, landed_event_ingestion

JOBS = {
    "bronze_to_silver_bookings": bookings.bronze_to_silver_bookings,
    "silver_bookings_as_of": bookings.silver_bookings_as_of,
    "silver_bookings_incremental_merge": history.silver_bookings_incremental_merge,
    "client_feature_snapshot": bookings.client_feature_snapshot,
    "trailing_client_features": bookings.trailing_client_features,
    "gold_active_client_features": bookings.gold_active_client_features,
    "booking_revenue_fact": bookings.booking_revenue_fact,
    "revenue_by_segment": bookings.revenue_by_segment,
    "segment_drilldown": bookings.segment_drilldown,
    "revenue_by_city": bookings.revenue_by_city,
    "bookings_by_space_status": bookings.bookings_by_space_status,
    "cancellation_rate_by_segment_city": bookings.cancellation_rate_by_segment_city,
    "top_spaces_by_revenue": bookings.top_spaces_by_revenue,
    "weekly_revenue_by_segment": bookings.weekly_revenue_by_segment,
    "booking_demand_by_day_type": bookings.booking_demand_by_day_type,
    "booking_metrics_over_time": bookings.booking_metrics_over_time,
    "segment_summary": bookings.segment_summary,
    "booking_status_transitions": bookings.booking_status_transitions,
    "booking_event_reconciliation": bookings.booking_event_reconciliation,
    "daily_booking_event_totals": bookings.daily_booking_event_totals,
    "workplace_events_decoded": events.workplace_events_decoded,
    "event_decode_error_report": events.event_decode_error_report,
    "occupancy_sliding_batch": events.occupancy_sliding_batch,
    "occupancy_stream": streams.occupancy_stream,
    "occupancy_upsert_sink": streams.occupancy_upsert_sink,
    "occupancy_tumbling_stream": streams.occupancy_tumbling_stream,
    "occupancy_by_minute_export": events.occupancy_by_minute_export,
    "utilization_by_space": events.utilization_by_space,
    "hourly_utilization_by_zone": events.hourly_utilization_by_zone,
    "zone_timeseries": events.zone_timeseries,
    "space_summary": events.space_summary,
    "running_zone_headcount": events.running_zone_headcount,
    "zone_capacity_utilization": events.zone_capacity_utilization,
    "locate_workplace_events": events.locate_workplace_events,
    "event_location_mismatches": events.event_location_mismatches,
    "late_event_audit": events.late_event_audit,
    "deduplicated_workplace_events": events.deduplicated_workplace_events,
    "workplace_visit_sessions": events.workplace_visit_sessions,
    "client_daily_activity": events.client_daily_activity,
    "run_kpis": events.run_kpis,
    "booking_no_shows": events.booking_no_shows,
    "booking_csv_ingestion": landed_csv_ingestion,
    "booking_event_ingestion": landed_event_ingestion,
    "bronze_backfill": quality.bronze_backfill,
    "feature_store_daily_quality": quality.feature_store_daily_quality,
    "feature_drift_by_segment": quality.feature_drift_by_segment,
    "latest_features": features.latest_features,
    "feature_materialization": features.feature_materialization,
    "feature_view_projection": features.feature_view_projection,
    "point_in_time_join": features.point_in_time_join,
    "bronze_retention_split": history.bronze_retention_split,
    "feature_contract_check": quality.feature_contract_check,
    "zone_peak_hours": events.zone_peak_hours,
    "booked_vs_actual_occupancy": events.booked_vs_actual_occupancy,
    "online_feature_change_feed": features.online_feature_change_feed,
}

SQL = reference_sql()


def test_every_reference_statement_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, folder, name):
    root = data_root(folder)
    df = JOBS[name](spark, root)
    got = df.collect()
    ref = duck(root).execute(SQL[name]).fetchall()
    assert_same_rows(got, ref)


def test_daily_and_engagement_jobs_run(spark):
    root = data_root("sf0.001")
    assert daily.client_engagement_score_daily(spark, root).count() > 0
