"""People present by the entrance gates: peak hours per zone, and presence against booked seats.

A headcount restarts at midnight UTC and holds between events, so an hour's mean follows from a
few sums. Events are added up per minute or hour first; nothing is expanded to single minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.money import exact_ratio
from deskpulse.session import broadcast_if_small, written


def gate_events(events: DataFrame) -> DataFrame:
    """Decoded gate events (with ``payload``) of a known space, identical payloads counted once."""
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    known = events.where(F.col("space_id").isNotNull())
    return known.select(digest, "space_id", "zone", "ts", "people_delta").distinct().drop("digest")


def zone_peak_hours(events: DataFrame) -> DataFrame:
    """Per space, zone and weekday (1 is Monday): the hour with the highest mean headcount.

    The mean runs over all minutes of that hour on every date of the weekday between the first and
    the last event, dates without events included. The earliest hour wins ties. An event adds to
    the rest of its own hour and to each later hour of its day, whatever the date, so dates can be
    added up before hours are compared.
    """
    zoned = events.where(F.col("zone").isNotNull())
    day = F.to_date("ts")
    per_hour = zoned.groupBy("space_id", "zone", (F.weekday(day) + 1).alias("weekday"), F.hour("ts").alias("from_hour")).agg(
        F.sum("people_delta").alias("net"),
        F.sum(F.col("people_delta") * (60 - F.minute("ts"))).alias("own_minutes"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    per_hour = written(per_hour, "gate_hours")
    hour = F.col("hour")
    minutes = F.when(hour == F.col("from_hour"), F.col("own_minutes")).when(hour > F.col("from_hour"), F.col("net") * 60).otherwise(0)
    keys = ["space_id", "zone", "weekday"]
    peaks = (
        per_hour.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .groupBy(*keys, "hour").agg(F.sum(minutes).alias("minutes"))
        .groupBy(*keys).agg(F.max(F.struct("minutes", (-hour).alias("earliest"))).alias("peak"))
    )
    span = per_hour.agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    # Days from the first date to this weekday, then one date a week up to the last.
    ahead = F.pmod(F.col("weekday") - 1 - F.weekday("first_day"), F.lit(7))
    dates = F.floor((F.datediff("last_day", "first_day") - ahead) / 7) + 1
    return peaks.crossJoin(F.broadcast(span)).select(
        *keys, (-F.col("peak.earliest")).cast("int").alias("peak_hour"),
        (F.col("peak.minutes") / (dates * 60)).cast("double").alias("mean_headcount"),
    )


def _minute(ts: str, up: bool = False) -> Column:
    """The number of an instant's minute since 1970; with ``up`` that of the next one unless it starts there."""
    return F.floor((F.unix_micros(ts) + (59_999_999 if up else 0)) / 60_000_000)


def _headcount_spans(events: DataFrame) -> DataFrame:
    """Stretches of minutes in which a space's headcount is the same: space_id, start, stop, people."""
    per_minute = events.groupBy("space_id", _minute("ts").alias("start")).agg(F.sum("people_delta").alias("delta"))
    midnight = (F.floor(F.col("start") / 1440) + 1) * 1440
    in_day = Window.partitionBy("space_id", F.floor(F.col("start") / 1440)).orderBy("start")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_minute.select(
        "space_id", "start", F.coalesce(F.lead("start").over(in_day), midnight).alias("stop"),
        F.sum("delta").over(so_far).alias("people"),
    )


def booked_vs_actual(silver: DataFrame, events: DataFrame, workplaces: DataFrame) -> DataFrame:
    """Per space and hour: mean seats booked, mean people present and their difference.

    A booking holds the largest capacity known for its workplace, one seat if none is. Hours
    run from that of the first gate event to that of the last; those in which a space has neither
    seats booked nor people present are left out.
    """
    present = written(_headcount_spans(events), "headcount_spans")
    span = present.agg(F.floor(F.min("start") / 60).alias("first_hour"), F.floor(F.max("start") / 60).alias("last_hour"))
    seats = workplaces.groupBy("workplace_id").agg(F.max("capacity").alias("capacity"))
    kept = silver.where(F.col("space_id").isNotNull() & ~F.col("status").eqNullSafe("CANCELLED"))
    booked = kept.join(seats, "workplace_id", "left").select(
        "space_id", _minute("start_ts", up=True).alias("start"), _minute("end_ts", up=True).alias("stop"),
        F.coalesce("capacity", F.lit(1)).cast("long").alias("seats"), F.lit(0).cast("long").alias("people"),
    )
    held = present.select("space_id", "start", "stop", F.lit(0).cast("long").alias("seats"), "people").union(booked)
    first = F.greatest(F.floor(F.col("start") / 60), F.col("first_hour"))
    last = F.least(F.floor((F.col("stop") - 1) / 60), F.col("last_hour"))
    hour = F.col("hour_no")
    minutes = F.least("stop", (hour + 1) * 60) - F.greatest("start", hour * 60)
    hourly = (
        held.where("(seats <> 0 or people <> 0) and start < stop").crossJoin(F.broadcast(span)).where(first <= last)
        .withColumn("hour_no", F.explode(F.sequence(first, last)))
        .groupBy("space_id", "hour_no")
        .agg((F.sum(F.col("seats") * minutes) / 60).alias("booked_seats"), (F.sum(F.col("people") * minutes) / 60).alias("headcount"))
    )
    return hourly.select(
        "space_id", F.timestamp_seconds(hour * 3600).alias("hour"), "booked_seats", "headcount",
        (F.col("headcount") - F.col("booked_seats")).alias("difference"),
    )


def room_fit(silver: DataFrame, events: DataFrame, workplaces: DataFrame) -> DataFrame:
    """Per room for several people: how large the parties of its bookings are against its capacity.

    ``events`` are decoded gate events with ``payload``; identical payloads count once. A client's party
    in a room is the net number of people who badged in under the client's id since midnight UTC; that of
    a booking is the greatest at any moment of it.
    """
    rooms = workplaces.groupBy("workplace_id").agg(F.max("capacity").alias("capacity")).where("capacity > 1")
    rooms = broadcast_if_small(rooms)
    badges = events.select(F.unhex(F.sha2("payload", 256)).alias("digest"), "client_id", "workplace_id", "ts", "people_delta").distinct()
    badges = written(badges.drop("digest"), "gate_badges")
    span = badges.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    per_moment = badges.where(F.col("client_id").isNotNull()).join(rooms.select("workplace_id"), "workplace_id", "left_semi").groupBy(
        "client_id", "workplace_id", F.to_date("ts").alias("day"), "ts"
    ).agg(F.sum("people_delta").alias("delta"))
    in_day = Window.partitionBy("client_id", "workplace_id", "day").orderBy("ts")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parties = per_moment.select(
        F.col("client_id").alias("_client"), F.col("workplace_id").alias("_room"), "day", F.col("ts").alias("from_ts"),
        F.coalesce(F.lead("ts").over(in_day), F.date_add("day", 1).cast("timestamp")).alias("to_ts"),
        F.sum("delta").over(so_far).alias("people"),
    )
    # Written out, so that adaptive execution can split the bookings of a client who has very many.
    parties = written(parties.where("people > 0"), "gate_parties")
    kept = silver.where(
        F.col("client_id").isNotNull() & ~F.col("status").eqNullSafe("CANCELLED") & (F.col("start_ts") < F.col("end_ts"))
    ).select("booking_id", "client_id", "workplace_id", "start_ts", "end_ts")
    booked = kept.join(rooms, "workplace_id").crossJoin(F.broadcast(span)).where("start_ts >= first_ts and end_ts <= last_ts")
    last_moment = F.col("end_ts") - F.make_dt_interval(secs=F.lit(0.000001))
    days = booked.withColumn("booked_day", F.explode(F.sequence(F.to_date("start_ts"), F.to_date(last_moment))))
    meets = (
        (F.col("client_id") == F.col("_client")) & (F.col("workplace_id") == F.col("_room")) & (F.col("booked_day") == F.col("day"))
        & (F.col("from_ts") < F.col("end_ts")) & (F.col("to_ts") > F.col("start_ts"))
    )
    sizes = days.join(parties, meets, "left").groupBy("workplace_id", "capacity", "booking_id").agg(F.max("people").alias("party"))
    fits = sizes.groupBy("workplace_id", "capacity").agg(
        F.count(F.lit(1)).alias("bookings"), F.count("party").alias("attended"), F.sum("party").alias("people")
    )
    mean = exact_ratio("people", "attended")
    return fits.select("workplace_id", "capacity", "bookings", "attended", mean.alias("mean_party"), (mean / F.col("capacity")).alias("fill"))
