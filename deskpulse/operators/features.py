"""Per-client booking features and the offline/online feature store.

The four features are the mean booking value, the number of bookings, the
share of cancelled bookings and the revenue. Money is summed as whole cents and
rounded half-up exactly (see ``functions.money``). The ``_30d`` names are the
contract's; the snapshot and gold builders use all clean bookings, and
``trailing_client_features`` is the true 30-day window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.events import is_cancelled
from deskpulse.functions.money import (
    cents_to_double,
    clean_double,
    exact_mean_money,
    exact_ratio,
    half_up_ratio,
    mean_money,
    to_cents,
)
from deskpulse.functions.ordering import last_per_key, sort_fields
from deskpulse.operators.profiles import client_attributes
from deskpulse.session import written
from deskpulse.sources import schemas

DEFAULT_AS_OF = "2026-06-30 03:00:00"
FEATURE_TTL = "7 days"


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp")


def booking_measures(bookings: DataFrame, count_null_status: bool = True, unique_bookings: bool = True) -> DataFrame:
    """Per client_id (NULL its own group): cents, priced rows, bookings, cancelled rows and
    the rate denominator. One partial + final aggregate; no Python.

    ``count_null_status``: rows with NULL status count in the rate's denominator (as
    not cancelled); otherwise the denominator is the rows with a status.
    ``unique_bookings``: the input has one row per booking_id (silver), so the
    booking count is a plain count; otherwise an exact distinct count is used.
    """
    bookings_expr = F.count("booking_id") if unique_bookings else F.count_distinct("booking_id")
    status_rows = F.count(F.lit(1)) if count_null_status else F.count("status")
    return bookings.groupBy("client_id").agg(
        F.sum(to_cents("total_price")).alias("cents"),
        F.count(to_cents("total_price")).alias("priced"),
        bookings_expr.alias("bookings"),
        F.sum(is_cancelled("status")).alias("cancelled"),
        status_rows.alias("status_rows"),
    )


def feature_columns(zero_defaults: bool) -> list[Column]:
    """The four feature columns from the measures of ``booking_measures``, rounded half-up;
    with ``zero_defaults`` a client without bookings gets zeros instead of NULLs."""
    avg = mean_money("cents", "priced")
    bookings = F.col("bookings")
    rate = half_up_ratio("cancelled", "status_rows", 3)
    revenue = cents_to_double("cents")
    if zero_defaults:
        avg, bookings, rate, revenue = (
            F.coalesce(avg, F.lit(0.0)),
            F.coalesce(bookings, F.lit(0).cast("long")),
            F.coalesce(rate, F.lit(0.0)),
            F.coalesce(revenue, F.lit(0.0)),
        )
    return [
        avg.alias("avg_booking_value_30d"),
        bookings.cast("long").alias("bookings_30d"),
        rate.alias("cancelled_booking_rate_30d"),
        revenue.alias("total_revenue_30d"),
    ]


def client_features(silver: DataFrame, profiles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Features for every registered client, stamped ``event_timestamp = as_of``.

    Clients without bookings get zeros; bookings of NULL or unregistered
    clients are ignored. Both sides are aggregated on client_id before the
    join, so the join reuses that partitioning instead of shuffling again.
    """
    attrs = client_attributes(profiles).select("client_id", "segment", "city")
    measures = booking_measures(silver.where(F.col("client_id").isNotNull()))
    return attrs.join(measures, "client_id", "left").select(
        "client_id", "segment", "city", *feature_columns(True), _ts(as_of).alias("event_timestamp")
    )


def active_client_features(silver: DataFrame, profiles: DataFrame) -> DataFrame:
    """Features for every client id that has clean bookings (NULL id its own row),
    with profile attributes where known. A NULL status leaves the rate's
    denominator; the rate is NULL when every status is NULL."""
    attrs = client_attributes(profiles).select("client_id", "segment", "city")
    measures = booking_measures(silver, count_null_status=False)
    return measures.join(attrs, "client_id", "left").select(
        "client_id", "segment", "city", *feature_columns(False)
    )


def trailing_client_features(silver: DataFrame, profiles: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """``client_features`` over bookings created in ``(as_of - days, as_of]``."""
    end = _ts(as_of)
    window = silver.where(
        (F.col("created_at") > end - F.make_dt_interval(F.lit(days))) & (F.col("created_at") <= end)
    )
    return client_features(window, profiles, as_of)


# --- offline store -----------------------------------------------------------------------

def _newest_per_client(history: DataFrame) -> DataFrame:
    """One row per client_id: greatest event_timestamp, ties by the other columns in table order."""
    others = [c for c in history.columns if c not in ("client_id", "event_timestamp")]
    return last_per_key(history, ["client_id"], ["event_timestamp", *others])


def latest_features(history: DataFrame, end, start=None, ttl: str = FEATURE_TTL) -> DataFrame:
    """Newest feature row per client with event_timestamp in ``[start, end]`` (inclusive);
    ``start`` defaults to ``end - ttl``. The range filter is pushed to the scan."""
    end_c = _ts(end)
    start_c = _ts(start) if start is not None else end_c - F.expr(f"INTERVAL {ttl}")
    in_range = history.where((F.col("event_timestamp") >= start_c) & (F.col("event_timestamp") <= end_c))
    return _newest_per_client(in_range)


def materialize(online: DataFrame | None, history: DataFrame, start, end) -> DataFrame:
    """Merge the newest rows of ``[start, end]`` into an online table (one row per client).

    A client takes its row of the range unless the online one is newer, so an old
    range can be run again without harm. Returns the new table; the caller writes
    it to a new location, never over its input.
    """
    fresh = latest_features(history, end, start)
    if online is None:
        return fresh
    return _newest_per_client(online.unionByName(fresh))


def merge_online(online: DataFrame, fresh: DataFrame) -> DataFrame:
    """The newer row of each client from two tables with one row per client and the same columns.

    A plain join on ``client_id``: tables that are bucketed by it are merged without a shuffle.
    Rows without a client id are left out, as no lookup can ask for them.
    """
    age = ["event_timestamp", *(c for c in online.columns if c not in ("client_id", "event_timestamp"))]
    old, new = (
        df.where(F.col("client_id").isNotNull()).select(
            "client_id", F.struct(*df.columns).alias(f"{name}_row"), F.struct(*sort_fields(df, age)).alias(f"{name}_age"))
        for name, df in (("old", online), ("new", fresh.select(*online.columns)))
    )
    keep = F.col("new_age").isNull() | (F.col("old_age") >= F.col("new_age"))
    newest = F.when(keep, F.col("old_row")).otherwise(F.col("new_row"))
    return old.join(new, "client_id", "full").select(newest.alias("row")).select("row.*")


def changed_online(online: DataFrame | None, history: DataFrame, run_ts, ttl: str = FEATURE_TTL) -> DataFrame:
    """The online table after a run at ``run_ts``, with ``changed``: whether the run added or replaced the row.

    A client's newest row of the ``ttl`` up to the run replaces an older online row, never one as new or newer.
    """
    fresh = latest_features(history, run_ts, ttl=ttl).select(*schemas.CLIENT_FEATURES.fieldNames(), F.lit(True).alias("changed"))
    if online is None:
        return fresh
    both = fresh.union(online.select(*schemas.CLIENT_FEATURES.fieldNames(), F.lit(False)))
    newest = F.max_by(F.struct(*fresh.columns), F.struct("event_timestamp", ~F.col("changed")))
    return both.groupBy("client_id").agg(newest.alias("row")).select("row.*")


def feature_view(history: DataFrame) -> DataFrame:
    """Feature rows in the serving view's column order, features as single precision."""
    return history.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FEATURE_VIEW.fields]
    )


def point_in_time_join(lookups: DataFrame, history: DataFrame, ttl_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """For each lookup (``client_id``, ``lookup_ts`` and any more columns), the newest feature row of that
    client with ``event_timestamp`` in ``[lookup_ts - ttl, lookup_ts]``, else NULL features.

    Each snapshot is the answer from its own time until the client's next snapshot or the end of
    its TTL. Such periods never overlap, so a lookup meets at most one, and nothing after
    ``lookup_ts`` can leak in. Periods are listed under each day they touch, which makes this an
    equality join on client and day. They are written out first: a plain table lets adaptive
    execution split the lookups of a client who has very many.
    """
    features = [c for c in history.columns if c not in ("client_id", "event_timestamp")]
    snapshots = last_per_key(history, ["client_id", "event_timestamp"], features, drop_null_keys=True)
    upcoming = F.lead("event_timestamp").over(Window.partitionBy("client_id").orderBy("event_timestamp"))
    expires = F.col("event_timestamp") + F.make_dt_interval(secs=F.lit(ttl_seconds))
    last_day = F.to_date(F.least("expires", "upcoming"))
    periods = snapshots.withColumns({"upcoming": upcoming, "expires": expires}).select(
        F.col("client_id").alias("_client"), F.explode(F.sequence(F.to_date("event_timestamp"), last_day)).alias("_day"),
        *features, F.col("event_timestamp").alias("feature_timestamp"), "upcoming", "expires",
    )
    periods = written(periods, "feature_periods")
    at = F.col("lookup_ts")
    valid = (at >= F.col("feature_timestamp")) & (at <= F.col("expires")) & F.coalesce(at < F.col("upcoming"), F.lit(True))
    joined = lookups.join(periods, (F.col("client_id") == F.col("_client")) & (F.to_date("lookup_ts") == F.col("_day")) & valid, "left")
    return joined.select(*lookups.columns, *features, "feature_timestamp")


def feature_drift(history: DataFrame, threshold_pct: float = 20.0) -> DataFrame:
    """Day-over-day drift of the mean client features per segment in the offline store.

    Per segment (NULL dropped, text exact) and UTC day of event_timestamp: rows,
    the mean average booking value (exact on cents), the mean booking count and
    the mean cancellation rate (exact on thousandths), and the percent change of
    the mean booking value against the segment's previous day with rows;
    ``drifted`` when its magnitude exceeds ``threshold_pct``. The window runs per
    segment over one row per day.
    """
    daily = history.where(F.col("segment").isNotNull()).groupBy(
        "segment", F.to_date("event_timestamp").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(to_cents("avg_booking_value_30d")).alias("value_cents"),
        F.count(to_cents("avg_booking_value_30d")).alias("valued"),
        F.sum("bookings_30d").alias("bookings"),
        F.count("bookings_30d").alias("counted"),
        F.sum(F.round(clean_double("cancelled_booking_rate_30d") * 1000).cast("long")).alias("rate_milli"),
        F.count(clean_double("cancelled_booking_rate_30d")).alias("rated"),
    )
    means = daily.select(
        "segment", "day", "rows",
        exact_mean_money("value_cents", "valued").alias("mean_avg_booking_value"),
        exact_ratio("bookings", "counted").alias("mean_bookings"),
        F.when(F.col("rated") > 0, F.col("rate_milli").cast("double") / (F.col("rated") * 1000).cast("double"))
        .alias("mean_cancel_rate"),
    )
    prev = F.lag("mean_avg_booking_value").over(Window.partitionBy("segment").orderBy("day"))
    change = F.when(prev != 0, (F.col("mean_avg_booking_value") - prev) * 100.0 / prev)
    return means.withColumn("avg_value_change_pct", change).withColumn(
        "drifted", F.coalesce(F.abs(F.col("avg_value_change_pct")) > threshold_pct, F.lit(False))
    )
