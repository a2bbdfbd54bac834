"""Feature store jobs: latest rows, materialization, point-in-time retrieval, projection,
and the daily backfill of trailing features."""

from __future__ import annotations

import datetime as _dt
import uuid
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.events import is_cancelled
from deskpulse.functions.ordering import last_per_key
from deskpulse.functions.money import to_cents
from deskpulse.operators import features
from deskpulse.operators.cleaning import parse_booking_times, valid_booking
from deskpulse.operators.profiles import client_attributes
from deskpulse.session import run_dir, prepare_session
from deskpulse.sources import files, schemas
from deskpulse.sources.tables import read_table


def latest_features(spark: SparkSession, root: str, end: str = "2026-06-29 00:00:00") -> DataFrame:
    """Newest feature row per client within the 7 days up to ``end``."""
    prepare_session(spark)
    return features.latest_features(read_table(spark, root, "feature_snapshots"), end)


def feature_view_projection(spark: SparkSession, root: str) -> DataFrame:
    """Offline feature rows in the serving view's column order, features as single precision."""
    prepare_session(spark)
    return features.feature_view(read_table(spark, root, "feature_snapshots"))


def point_in_time_join(spark: SparkSession, root: str) -> DataFrame:
    """Each lookup with the client's newest features known at its time, within the 7-day TTL."""
    prepare_session(spark)
    return features.point_in_time_join(
        read_table(spark, root, "feature_lookups"), read_table(spark, root, "feature_snapshots")
    )


MATERIALIZE_RANGES = (
    ("2026-06-15 00:00:00", "2026-06-22 00:00:00"),
    ("2026-06-22 00:00:00", "2026-06-29 00:00:00"),
)


def materialize_online(spark: SparkSession, history: DataFrame, ranges, online_root: str) -> str:
    """Run materializations over consecutive ranges, carrying on from the newest finished version
    in ``online_root``. Each writes a new version, never over an old one. Returns the path of the last."""
    versions = files.table_versions(spark, online_root)
    done = [number for number, finished in versions if finished]
    path = f"{online_root}/v{done[-1]:04d}" if done else None
    number = max([0, *(number for number, _ in versions)])
    for start, end in ranges:
        merged = features.materialize(spark.read.parquet(path) if path else None, history, start, end)
        number += 1
        path = f"{online_root}/v{number:04d}"
        merged.write.parquet(path)
    return path


def feature_materialization(spark: SparkSession, root: str) -> DataFrame:
    """The online table after materializing two consecutive 7-day ranges from empty."""
    prepare_session(spark)
    history = read_table(spark, root, "feature_snapshots")
    path = materialize_online(spark, history, MATERIALIZE_RANGES, run_dir(spark, "online_features"))
    return spark.read.parquet(path).select(*schemas.CLIENT_FEATURES.fieldNames())


def materialize_bucketed(spark: SparkSession, history: DataFrame, ranges, buckets: int = 64) -> DataFrame:
    """As ``materialize_online``, in tables bucketed by client: only a range's new rows are shuffled, never the online table.

    Each range writes a table of its new rows and a new version of the online table; the last version is returned.
    """
    online = None
    for start, end in ranges:
        fresh = features.latest_features(history, end, start).where(F.col("client_id").isNotNull())
        fresh = files.write_bucketed(fresh, "client_id", _table_name("fresh"), run_dir(spark, "fresh_features"), buckets)
        if online is not None:
            merged = features.merge_online(online, fresh)
            fresh = files.write_bucketed(merged, "client_id", _table_name("online"), run_dir(spark, "online_features"), buckets)
        online = fresh
    return online


def _table_name(kind: str) -> str:
    return f"{kind}_features_{uuid.uuid4().hex}"


def online_features_served(spark: SparkSession, root: str) -> DataFrame:
    """What the online table answers to each client that was looked up: its newest features in the serving
    view's columns and types, NULL where the client has none. Lookups of no client are left out."""
    prepare_session(spark)
    online = materialize_bucketed(spark, read_table(spark, root, "feature_snapshots"), MATERIALIZE_RANGES)
    asked = read_table(spark, root, "feature_lookups").where(F.col("client_id").isNotNull()).select("client_id").distinct()
    return asked.join(features.feature_view(online), "client_id", "left")


def publish_feature_changes(spark: SparkSession, history: DataFrame, run_times: list[str], online_root: str) -> None:
    """Materialize once per run time, each run carrying on from the newest finished version in ``online_root``.

    A version is a folder ``version=N`` with the run's changed and unchanged rows apart, so the
    changes of all runs are read without the rest.
    """
    present = [int(v) for v in files.list_partition_values(spark, online_root, "version")]
    finished = [v for v in present if files.path_exists(spark, f"{online_root}/version={v}/_SUCCESS")]
    newest, number = max(finished, default=None), max(present, default=0)
    schema = schemas.CLIENT_FEATURES
    for run_ts in run_times:
        online = None if newest is None else spark.read.schema(schema).parquet(f"{online_root}/version={newest}")
        newest = number = number + 1
        changed = features.changed_online(online, history, run_ts).withColumn("run_ts", F.lit(run_ts).cast("timestamp"))
        changed.write.partitionBy("changed").parquet(f"{online_root}/version={number}")


def read_feature_changes(spark: SparkSession, online_root: str) -> DataFrame:
    """The rows that each run added or replaced, with the time of the run."""
    columns = ["run_ts", *schemas.CLIENT_FEATURES.fieldNames()]
    types = {f.name: f.dataType.simpleString() for f in schemas.CLIENT_FEATURES} | {"run_ts": "timestamp"}
    stored = ", ".join(f"{c} {types[c]}" for c in columns)
    versions = spark.read.schema(f"{stored}, version int, changed boolean").parquet(online_root)
    return versions.where("changed").select(*columns)


def online_feature_change_feed(
    spark: SparkSession, root: str, start: str = "2026-05-01", end: str = "2026-06-29", hour: int = 4
) -> DataFrame:
    """The clients whose online features each daily run changed, with their new values."""
    prepare_session(spark)
    online = run_dir(spark, "online_feature_changes")
    runs = [f"{day} {hour:02d}:00:00" for day in _day_range(start, end)]
    publish_feature_changes(spark, read_table(spark, root, "feature_snapshots"), runs, online)
    return read_feature_changes(spark, online)


# --- daily backfill ---------------------------------------------------------------------------

def _day_range(start: str, end: str) -> list[str]:
    d0, d1 = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    return [(d0 + _dt.timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]


def trailing_features_by_day(
    loads: DataFrame, profiles: DataFrame, days: list[str], run_hour: int = 3, window_days: int = 30
) -> DataFrame:
    """Trailing features as of ``D run_hour:00`` for every day D in ``days``, each from the
    silver that loads up to D would give, in one job.

    A bronze copy of a booking is the current one from its load date until the booking's next
    load, and counts for the days within ``window_days`` after its creation. It adds to its
    client's measures on the first of these days and takes as much away behind the last, so the
    measures of a day are running sums. A client's sums are listed under each day only when they
    are known. Clients without bookings on a day get zeros. Times are read only of valid copies
    that are current on a day in ``days``.
    """
    # The day list is a bounded parameter; inside the job a day is its place in the list.
    day_list = sorted({_dt.date.fromisoformat(d) for d in days})
    span = (day_list[-1] - day_list[0]).days + 1
    places = F.lit([bisect_left(day_list, day_list[0] + _dt.timedelta(days=i)) for i in range(span)])

    def first_from(day: Column) -> Column:
        """The place of the first requested day on or after ``day``, NULL if there is none."""
        after = F.date_diff(day, F.lit(day_list[0]))
        return F.get(places, F.when(after <= 0, 0).when(after > 0, after))

    others = [c for c in schemas.BOOKING_LOAD.fieldNames() if c not in ("booking_id", "dt")]
    # One shuffle on booking_id serves both the per-load choice and the window.
    by_booking = loads.select(*schemas.BOOKING_LOAD.fieldNames()).repartition("booking_id")
    per_load = last_per_key(by_booking, ["booking_id", "dt"], others)
    w = Window.partitionBy("booking_id").orderBy("dt")
    copies = per_load.withColumn("next_dt", F.lead("dt").over(w))
    current_from, current_to = first_from(F.col("dt")), first_from(F.col("next_dt"))
    counts = (
        valid_booking() & F.col("client_id").isNotNull() & current_from.isNotNull()
        & F.coalesce(current_from < current_to, F.lit(True))
    )
    created = F.when(counts, F.col("created_at")).alias("created_at")
    dated = copies.select("booking_id", "client_id", "status", "total_price", "dt", "next_dt", created)
    dated = parse_booking_times(dated, ["created_at"])
    # The first day whose run time is not before the creation. It comes out of a one-row generator, which
    # filters can't cross: otherwise each use of it would parse the time again.
    since_run = F.col("created_at") - F.make_dt_interval(hours=F.lit(run_hour))
    first_day = F.to_date(since_run + F.make_dt_interval(F.lit(1), secs=F.lit(-0.000001)))
    dated = dated.select("*", F.inline(F.array(F.struct(first_day.alias("first_day"))))).where(F.col("first_day").isNotNull())
    spans = dated.select(
        "*",
        first_from(F.greatest("dt", "first_day")).alias("enters"),
        first_from(F.least("next_dt", F.date_add("first_day", window_days))).alias("leaves"),
    )
    steps = F.array(
        F.struct(F.col("enters").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("leaves").alias("day"), F.lit(-1).alias("sign")),
    )
    inside = F.col("enters").isNotNull() & F.coalesce(F.col("enters") < F.col("leaves"), F.lit(True))
    changes = spans.where(inside).select("*", F.inline(steps)).where(F.col("day").isNotNull())
    cents = to_cents("total_price")
    amounts = {
        "cents": cents,
        "priced": cents.isNotNull().cast("int"),
        "bookings": F.col("booking_id").isNotNull().cast("int"),
        "cancelled": is_cancelled("status"),
        "status_rows": F.lit(1),
    }
    per_day = changes.groupBy("client_id", "day").agg(*[F.sum(F.col("sign") * a).alias(name) for name, a in amounts.items()])
    changed = client_attributes(profiles).select("client_id", "segment", "city").join(per_day, "client_id", "left")
    by_day = Window.partitionBy("client_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {name: F.sum(name).over(so_far) for name in amounts}
    periods = changed.withColumns({**sums, "previous": F.lag("day").over(by_day), "upcoming": F.lead("day").over(by_day)})
    # A change holds until the client's next one; the first is listed under the days before it too, with zeros.
    start = F.when(F.col("previous").isNotNull(), F.col("day")).otherwise(0)
    listed = periods.select("*", F.explode(F.sequence(start, F.coalesce("upcoming", F.lit(len(day_list))) - 1)).alias("at"))
    measured = listed.select(
        "client_id", "segment", "city", F.get(F.lit(day_list), F.col("at")).alias("day"),
        *[F.coalesce(F.when(F.col("at") >= F.col("day"), F.col(name)), F.lit(0)).alias(name) for name in amounts],
    )
    run_time = F.to_timestamp(F.col("day")) + F.make_dt_interval(hours=F.lit(run_hour))
    return measured.select("client_id", "segment", "city", *features.feature_columns(True), run_time.alias("event_timestamp"), "day")


def backfill_offline_store(
    spark: SparkSession, loads: DataFrame, profiles: DataFrame, store_path: str,
    start: str, end: str, rerun_days: list[str] | None = None,
) -> None:
    """Append each missing day's snapshot to the offline store (partitioned by day).

    A restart computes only the days not yet in the store; ``rerun_days``
    recomputes the given days and replaces only their partitions.
    """
    present = set(files.list_partition_values(spark, store_path, "day"))
    todo = [d for d in _day_range(start, end) if d not in present]
    todo = sorted(set(todo) | set(rerun_days or []))
    if not todo:
        return
    files.write_partitions(trailing_features_by_day(loads, profiles, todo), store_path, "day")


def daily_feature_backfill(
    spark: SparkSession, root: str, start: str = "2026-05-01", end: str = "2026-06-30"
) -> DataFrame:
    """Trailing 30-day features as of 03:00 on every day, from the loads available that day."""
    prepare_session(spark)
    store = f"{run_dir(spark, 'offline_store')}/client_features"
    backfill_offline_store(
        spark, read_table(spark, root, "booking_loads"), read_table(spark, root, "client_profiles"), store, start, end
    )
    return spark.read.parquet(store).select(*schemas.CLIENT_FEATURES.fieldNames())
