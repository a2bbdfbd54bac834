"""Workplace event jobs: decoding, quarantine, event analytics and batch occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import active_clients, activity, decode, occupancy, presence
from deskpulse.plans.bookings import _silver, client_feature_snapshot
from deskpulse.session import prepare_session, run_dir, written
from deskpulse.sources import files, layout
from deskpulse.sources.tables import read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, root, "event_messages")


def _events(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return decode.decoded_events(_messages(spark, root), extra)


def workplace_events_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Typed workplace events with an event-time column; undecodable messages are left out."""
    return _events(spark, root)


def event_decode_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per hour of arrival and reason."""
    return decode.decode_error_report(_messages(spark, root))


def deduplicated_workplace_events(spark: SparkSession, root: str) -> DataFrame:
    """One event per identical payload, the earliest arriving copy."""
    return activity.deduplicate_retries(_events(spark, root, ("payload", "broker_ts")))


def locate_workplace_events(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded event with its workplace's space and zone when the workplace is known."""
    return activity.locate_events(_events(spark, root), read_table(spark, root, "workplaces"))


def event_location_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Per known workplace: events with a space and zone, and how many disagree with the dimension."""
    return activity.location_mismatches(_events(spark, root), read_table(spark, root, "workplaces"))


def late_event_audit(spark: SparkSession, root: str) -> DataFrame:
    """Events arriving more than the 10-second allowance behind the running watermark, with their lateness."""
    return activity.late_events(_events(spark, root, ("broker_ts",)))


def workplace_visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins paired with the next check-out per client and workplace, with durations."""
    return activity.visit_sessions(_events(spark, root))


def frequent_event_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients with at least one percent of all decoded events, with their counts and shares."""
    return activity.frequent_clients(_events(spark, root))


def approx_distinct_clients_by_space_day(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per space and UTC day, with exact event counts."""
    return activity.distinct_clients_by_space_day(_events(spark, root))


def event_replay_publish(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events as keyed JSON messages for replaying a topic."""
    return activity.replay_messages(_events(spark, root))


def occupancy_sliding_batch(spark: SparkSession, root: str) -> DataFrame:
    """Complete 5-minute/1-minute sliding occupancy over all decoded events."""
    return occupancy.occupancy_sliding(_events(spark, root))


def occupancy_by_minute_export(spark: SparkSession, root: str) -> DataFrame:
    """Minute-bucket occupancy labelled as 5-minute windows, sorted."""
    return occupancy.occupancy_by_minute(_events(spark, root))


def utilization_by_space(spark: SparkSession, root: str) -> DataFrame:
    """Summed net people and event counts of the sliding windows per space."""
    return occupancy.utilization_by_space(occupancy_sliding_batch(spark, root))


def hourly_utilization_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Summed net people and event counts of the sliding windows per hour, space and zone."""
    return occupancy.hourly_utilization(occupancy_sliding_batch(spark, root))


def zone_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Net people per window start and 'space / zone' label over the sliding windows, in time order."""
    return occupancy.zone_timeseries(occupancy_sliding_batch(spark, root))


def space_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per space and zone: summed net people and events over the minute buckets, with a bar width."""
    return occupancy.space_summary(occupancy_by_minute_export(spark, root))


def running_zone_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Net headcount per space and zone at the end of each minute with events, restarting at midnight UTC."""
    return occupancy.running_headcount(_events(spark, root))


def zone_capacity_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Daily peak headcount per space and zone against the zone's seat capacity."""
    return occupancy.zone_capacity_utilization(running_zone_headcount(spark, root), read_table(spark, root, "workplaces"))


def client_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per client and UTC day: check-ins, bookings created and their value."""
    return activity.client_daily_activity(_events(spark, root), _silver(spark, root))


def booking_no_shows(spark: SparkSession, root: str) -> DataFrame:
    """Per space and day: finished bookings whose client never passed the entrance gate for the
    booked workplace between 15 minutes before the start and the end."""
    gate = decode.decoded_events(read_table(spark, root, "gate_messages"))
    attendance = activity.booking_attendance(_silver(spark, root), gate)
    return activity.no_shows_by_space_day(attendance)


def run_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the client features table and of the minute occupancy aggregates."""
    features = client_feature_snapshot(spark, root).agg(F.count(F.lit(1)).alias("client_feature_rows"))
    minutes = occupancy_by_minute_export(spark, root).agg(F.count(F.lit(1)).alias("occupancy_rows"))
    return features.crossJoin(minutes)


def _gate_events(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return presence.gate_events(decode.decoded_events(read_table(spark, root, "gate_messages"), ("payload",)))


def zone_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per space, zone and weekday: the hour with the highest mean headcount by the entrance gates."""
    return presence.zone_peak_hours(_gate_events(spark, root))


def booked_vs_actual_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per space and hour: mean seats booked against mean people present by the entrance gates."""
    return presence.booked_vs_actual(_silver(spark, root), _gate_events(spark, root), read_table(spark, root, "workplaces"))


def meeting_room_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per meeting and team room: how many people come to its bookings, compared with its capacity."""
    gate = decode.decoded_events(read_table(spark, root, "gate_messages"), ("payload",))
    return presence.room_fit(_silver(spark, root), gate, read_table(spark, root, "workplaces"))


def topic_backlog_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition and hour of arrival: messages landed against messages decoded."""
    return decode.topic_backlog(_messages(spark, root))


def active_clients_trailing(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Weekly and monthly active clients per space and day, from stored summaries of single dates.

    The summaries in ``store`` are replaced for the dates with events and kept for all others.
    """
    store = store or f"{run_dir(spark, 'active_clients')}/summaries"
    files.write_partitions(active_clients.client_summaries(_events(spark, root)), store, "day")
    summaries = spark.read.schema("space_id string, clients binary, day date").parquet(store)
    return active_clients.trailing_active_clients(summaries)


def occupancy_file_layout(spark: SparkSession, root: str, path: str | None = None, files: int = 64) -> DataFrame:
    """Store the sliding occupancy so that readers of one zone, one space or one time skip most files, and
    report per space and zone its windows and the files that a dashboard of that zone reads."""
    windows = written(occupancy_sliding_batch(spark, root), "occupancy_windows")
    path = path or run_dir(spark, "occupancy_along_curve")
    layout.write_along_curve(windows, ["window_start", "space_id", "zone"], path, files)
    return layout.files_by_value(spark.read.schema(windows.schema).parquet(path), ["space_id", "zone"])
