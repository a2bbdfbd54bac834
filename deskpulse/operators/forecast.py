"""Client engagement scores and a seasonal occupancy forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.events import CANCELLED, CHECK_IN
from deskpulse.functions.money import to_cents

# Weights of the daily engagement score: a check-in is the unit; creating a
# booking counts three check-ins; every 1,000 of booked value adds one.
CHECK_IN_WEIGHT = 1.0
BOOKING_WEIGHT = 3.0
VALUE_WEIGHT_PER_1000 = 1.0


def engagement_scores(activity: DataFrame, attrs: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Daily engagement per registered client from ``client_daily_activity`` rows.

    ``engagement_score`` weighs the day's check-ins, bookings created and
    booked value; ``score_7d`` sums it over the trailing ``trailing_days``
    days (a range window per client over day numbers: one row per active day,
    so partitions stay small). Scores are summed exactly in units of 1/100,000
    (booked value is whole cents, and 1,000 of value is one point) and
    converted to double once.
    """
    unit = 100_000
    units = (
        F.col("check_ins") * int(CHECK_IN_WEIGHT * unit)
        + F.col("bookings_created") * int(BOOKING_WEIGHT * unit)
        + to_cents("booking_value") * int(VALUE_WEIGHT_PER_1000)
    ).cast("long")
    rows = activity.join(attrs.select("client_id", "segment"), "client_id", "inner").withColumn("units", units)
    day_no = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("client_id").orderBy(day_no).rangeBetween(-(trailing_days - 1), 0)
    return rows.select(
        "client_id", "segment", "day", "check_ins", "bookings_created", "booking_value",
        (F.col("units") / float(unit)).alias("engagement_score"),
        (F.sum("units").over(w) / float(unit)).alias("score_7d"),
    )


def hourly_checkins(events: DataFrame) -> DataFrame:
    """Check-ins and net people per space, zone and hour (rows without a space or zone dropped)."""
    kept = events.where(F.col("space_id").isNotNull() & F.col("zone").isNotNull())
    return kept.groupBy("space_id", "zone", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count_if(F.col("event_type") == CHECK_IN).alias("check_ins"),
        F.sum("people_delta").cast("long").alias("net_people"),
    )


def seasonal_profile(hourly: DataFrame, train_start, train_end) -> DataFrame:
    """Mean hourly check-ins and net people per (space, zone, weekday, hour) over the training
    weeks; hours without events count as zero (the number of weeks is the denominator)."""
    h = hourly.where((F.col("hour") >= F.lit(train_start).cast("timestamp")) & (F.col("hour") < F.lit(train_end).cast("timestamp")))
    weeks = F.lit(1.0) * (F.unix_seconds(F.lit(train_end).cast("timestamp")) - F.unix_seconds(F.lit(train_start).cast("timestamp"))) / (7 * 86400)
    return h.groupBy(
        "space_id", "zone", F.dayofweek("hour").alias("weekday"), F.hour("hour").alias("hour_of_day")
    ).agg(
        (F.sum("check_ins") / weeks).alias("mean_check_ins"),
        (F.sum("net_people") / weeks).alias("mean_net_people"),
    )


def active_clients_by_day(snapshots: DataFrame) -> DataFrame:
    """Clients with at least one booking in their 30-day features, per snapshot day."""
    return snapshots.where(F.col("bookings_30d") > 0).groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count_distinct("client_id").alias("active_clients")
    )


def booking_starts_profile(silver: DataFrame, train_start, train_end) -> DataFrame:
    """Mean weekly non-cancelled bookings starting per (space, weekday, hour)."""
    weeks = (F.unix_seconds(F.lit(train_end).cast("timestamp")) - F.unix_seconds(F.lit(train_start).cast("timestamp"))) / (7 * 86400)
    b = silver.where(
        F.col("start_ts").isNotNull() & ~F.col("status").eqNullSafe(F.lit(CANCELLED))
        & (F.col("start_ts") >= F.lit(train_start).cast("timestamp")) & (F.col("start_ts") < F.lit(train_end).cast("timestamp"))
    )
    return b.groupBy("space_id", F.dayofweek("start_ts").alias("weekday"), F.hour("start_ts").alias("hour_of_day")).agg(
        (F.count(F.lit(1)) / weeks).alias("mean_booking_starts")
    )


def forecast_occupancy(
    events: DataFrame, silver: DataFrame, snapshots: DataFrame, train_start: str, origin: str, horizon_days: int = 7
) -> DataFrame:
    """Hourly check-in forecast per space and zone for ``horizon_days`` after ``origin``.

    Seasonal mean of the same weekday and hour over ``[train_start, origin)``,
    scaled by client growth: active clients in the feature snapshots at the
    origin over their mean during training. Booking starts per slot are given
    alongside as the booked demand.
    """
    profile = seasonal_profile(hourly_checkins(events), train_start, origin)
    active = active_clients_by_day(snapshots)
    growth = active.agg(
        F.max(F.when(F.col("day") < F.lit(origin).cast("date"), F.struct("day", "active_clients"))).alias("last"),
        F.avg(F.when((F.col("day") >= F.lit(train_start).cast("date")) & (F.col("day") < F.lit(origin).cast("date")),
                     F.col("active_clients"))).alias("mean_active"),
    ).select(F.coalesce(F.col("last.active_clients") / F.col("mean_active"), F.lit(1.0)).alias("growth"))
    spine = events.sparkSession.range(horizon_days * 24).select(
        (F.lit(origin).cast("timestamp") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour")
    )
    zones = profile.select("space_id", "zone").distinct()
    slots = zones.crossJoin(F.broadcast(spine)).select(
        "space_id", "zone", "hour", F.dayofweek("hour").alias("weekday"), F.hour("hour").alias("hour_of_day")
    )
    starts = booking_starts_profile(silver, train_start, origin)
    out = (
        slots.join(profile, ["space_id", "zone", "weekday", "hour_of_day"], "left")
        .join(starts, ["space_id", "weekday", "hour_of_day"], "left")
        .crossJoin(F.broadcast(growth))
    )
    return out.select(
        "space_id", "zone", "hour",
        (F.coalesce("mean_check_ins", F.lit(0.0)) * F.col("growth")).alias("expected_check_ins"),
        (F.coalesce("mean_net_people", F.lit(0.0)) * F.col("growth")).alias("expected_net_people"),
        F.coalesce("mean_booking_starts", F.lit(0.0)).alias("expected_booking_starts"),
        "growth",
    )
