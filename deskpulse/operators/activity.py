"""Event-level analytics: deduplication, location, lateness, visits, heavy hitters.

All inputs are decoded workplace events (``operators.decode``). Work that needs
an order over events (lateness, visits) is split into bounded blocks - minutes
of arrival, or days per client and workplace - and the state carried across
block boundaries is computed from a much smaller per-block summary, so no
single task has to hold the rows of a hot client or an entire stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.events import CHECK_IN, CHECK_OUT
from deskpulse.functions.money import cents_to_double, to_cents
from deskpulse.functions.time import iso_utc_text
from deskpulse.operators.profiles import workplace_locations
from deskpulse.session import broadcast_if_small, written

EVENT_COLUMNS = ["event_id", "client_id", "event_type", "space_id", "workplace_id", "zone"]


def deduplicate_retries(events: DataFrame) -> DataFrame:
    """One event per identical payload: the earliest arriving copy (broker_ts, partition, offset).

    ``events`` carries ``payload`` and ``broker_ts``. NULL event ids never
    collapse, because the key is the payload, not the id. Payloads are grouped
    by their SHA-256 digest (32 bytes instead of payloads of up to several
    kilobytes in the shuffle); equal text gives equal digests, and distinct
    payloads colliding is not a practical concern at 256 bits.
    """
    keep = ["topic_partition", "msg_offset", *EVENT_COLUMNS, "ts"]
    first = events.groupBy(F.unhex(F.sha2("payload", 256)).alias("digest")).agg(
        F.min(F.struct("broker_ts", "topic_partition", "msg_offset", *[c for c in keep if c not in ("topic_partition", "msg_offset")])).alias("m")
    )
    return first.select(*[F.col(f"m.{c}").alias(c) for c in keep])


def locate_events(events: DataFrame, workplaces: DataFrame) -> DataFrame:
    """Each event with its workplace's space and zone when the workplace is known (exact id),
    else the payload's; ``located`` tells which. The workplace dimension is broadcast
    after a bounded row count proves it small."""
    places = broadcast_if_small(workplace_locations(workplaces)).select(
        F.col("workplace_id").alias("_w"), F.col("space_id").alias("_s"), F.col("zone").alias("_z"), F.lit(True).alias("_hit")
    )
    joined = events.join(places, events["workplace_id"] == places["_w"], "left")
    located = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "topic_partition", "msg_offset", "workplace_id",
        F.when(located, F.col("_s")).otherwise(F.col("space_id")).alias("space_id"),
        F.when(located, F.col("_z")).otherwise(F.col("zone")).alias("zone"),
        located.alias("located"),
    )


def location_mismatches(events: DataFrame, workplaces: DataFrame) -> DataFrame:
    """Per known workplace: events with a space and zone, and how many disagree with the dimension."""
    places = broadcast_if_small(workplace_locations(workplaces)).select(
        F.col("workplace_id"), F.col("space_id").alias("_s"), F.col("zone").alias("_z")
    )
    rows = events.where(F.col("space_id").isNotNull() & F.col("zone").isNotNull()).join(places, "workplace_id", "inner")
    differs = ~F.col("space_id").eqNullSafe(F.col("_s")) | ~F.col("zone").eqNullSafe(F.col("_z"))
    return rows.groupBy("workplace_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(differs).alias("mismatched")
    )


ARRIVAL = ("broker_ts", "topic_partition", "msg_offset")


def with_earlier_peak(events: DataFrame) -> DataFrame:
    """``events`` with ``earlier_peak``: the greatest ``ts`` of all events that arrived before, NULL for the first.

    Arrival order is that of ``ARRIVAL``. Events are cut into blocks of about equal size along it,
    however many arrive at once; only one row per block is looked at in order by a single task.
    Blocks are written out, because two reads of a range partitioning need not cut alike.
    """
    decoded = written(events, "arrivals")
    blocks = decoded.repartitionByRange(*ARRIVAL).withColumn("_block", F.spark_partition_id())
    blocks = written(blocks, "arrival_blocks")
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    peaks = blocks.groupBy("_block").agg(F.max("ts").alias("_peak"))
    earlier = peaks.select("_block", F.max("_peak").over(before).alias("_earlier"))
    inside = Window.partitionBy("_block").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("_inside", F.max("ts").over(inside)).join(F.broadcast(earlier), "_block")
    return placed.select(*events.columns, F.greatest("_inside", "_earlier").alias("earlier_peak"))


def late_events(events: DataFrame, allowance_seconds: int = 10) -> DataFrame:
    """Events arriving behind the watermark: the greatest ``ts`` among earlier arrivals minus the allowance."""
    placed = with_earlier_peak(events.select(*ARRIVAL, "ts"))
    watermark = F.col("earlier_peak") - F.make_dt_interval(secs=F.lit(allowance_seconds))
    out = placed.select("topic_partition", "msg_offset", "ts", watermark.alias("watermark")).where(F.col("ts") < F.col("watermark"))
    return out.withColumn(
        "lateness_seconds",
        (F.unix_seconds("watermark") - F.unix_seconds("ts") + F.lit(allowance_seconds)).cast("long"),
    )


def visit_sessions(events: DataFrame) -> DataFrame:
    """Check-ins paired with the next check-out per client and workplace.

    Events equal in (client, workplace, type, ts) count once; at equal ts a
    check-out sorts before a check-in. A check-in is closed by the next event
    when that is a check-out, else it stays open.

    Windows run per client, workplace and day. Repeats are removed before, and times are whole
    seconds, so a window holds at most two rows per second of a day however busy the client is.
    The next event after a day's last check-in comes from the per-day firsts (the first event of
    each later day); both uses read the same exchange.
    """
    keys = ["client_id", "workplace_id", "day"]
    rows = events.where(
        F.col("client_id").isNotNull() & F.col("workplace_id").isNotNull()
        & F.col("event_type").isin(CHECK_IN, CHECK_OUT)
    ).select(
        "client_id", "workplace_id", "ts",
        F.when(F.col("event_type") == CHECK_OUT, 0).otherwise(1).alias("rank"),
        F.to_date("ts").alias("day"),
    ).distinct()
    w = Window.partitionBy(*keys).orderBy("ts", "rank")
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    point = F.struct("ts", "rank")
    nxt = rows.withColumns({"next": F.lead(point).over(w), "day_first": F.min(point).over(w_all)})
    firsts = nxt.select(*keys, "day_first").distinct()
    w_days = Window.partitionBy("client_id", "workplace_id").orderBy("day")
    following = firsts.select(*keys, F.lead("day_first").over(w_days).alias("next_day_first"))
    ins = nxt.where(F.col("rank") == 1).join(following, keys, "left")
    after = F.coalesce(F.col("next"), F.col("next_day_first"))
    closed = after.isNotNull() & (after["rank"] == 0)
    out_ts = F.when(closed, after["ts"])
    return ins.select(
        "client_id", "workplace_id", F.col("ts").alias("check_in_ts"), out_ts.alias("check_out_ts"),
        (F.unix_seconds(out_ts) - F.unix_seconds("ts")).cast("long").alias("duration_seconds"),
    )


def frequent_clients(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients with at least ``share`` of all events (NULL clients count in the total only).

    Counts are exact: a partial aggregate per client collapses even the
    busiest client inside each map task. They are written out, so the total reads them, not the events.
    """
    per_client = written(events.groupBy("client_id").agg(F.count(F.lit(1)).alias("events_estimate")), "events_per_client")
    total = per_client.agg(F.sum("events_estimate").alias("n"))
    return (
        per_client.crossJoin(F.broadcast(total))
        .where(F.col("client_id").isNotNull() & (F.col("events_estimate") >= F.col("n") * share))
        .select("client_id", "events_estimate", (F.col("events_estimate") / F.col("n")).alias("share"))
    )


def distinct_clients_by_space_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per space and UTC day, with exact event counts."""
    rows = events.where(F.col("client_id").isNotNull())
    return rows.groupBy("space_id", F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("client_id", rsd).cast("double").alias("clients_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def replay_messages(events: DataFrame) -> DataFrame:
    """Events as topic messages: key = client_id, value = JSON with the seven fields, NULLs
    written as JSON null and ``event_ts`` as ``yyyy-MM-ddTHH:mm:ssZ`` (UTC)."""
    body = F.struct(*[F.col(c) for c in EVENT_COLUMNS], iso_utc_text("ts").alias("event_ts"))
    return events.select(
        F.col("client_id").alias("key"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value")
    )


def client_daily_activity(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Per client and UTC day: check-ins, bookings created and their value (0 when none).

    Both sides are aggregated on (client_id, day) first, so the full outer join
    is between two small, identically partitioned tables.
    """
    checkins = (
        events.where((F.col("event_type") == CHECK_IN) & F.col("client_id").isNotNull())
        .groupBy("client_id", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("check_ins"))
    )
    created = (
        silver.where(F.col("client_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("client_id", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("bookings_created"), F.sum(to_cents("total_price")).alias("cents"))
    )
    joined = checkins.join(created, ["client_id", "day"], "full")
    return joined.select(
        "client_id", "day",
        F.coalesce("check_ins", F.lit(0)).cast("long").alias("check_ins"),
        F.coalesce("bookings_created", F.lit(0)).cast("long").alias("bookings_created"),
        F.coalesce(cents_to_double("cents"), F.lit(0.0)).alias("booking_value"),
    )


def booking_attendance(silver: DataFrame, events: DataFrame, grace_minutes: int = 15) -> DataFrame:
    """Each finished, non-cancelled booking with the first check-in by its client at its
    workplace from ``start_ts - grace`` on, and whether that check-in came by ``end_ts``.

    Only bookings with status exactly ACTIVE or COMPLETED, a client, a workplace and both
    times are judged, and only those lying inside the time span the event data covers.

    No range join: bookings and check-ins are unioned per (client, workplace, day)
    and scanned in descending time, where a running ``last(..., ignorenulls)`` gives
    each booking the nearest check-in at or after its start; the first check-in of
    any later day comes from a per-day summary. Nothing pairs a booking with every
    check-in of a hot client.
    """
    grace = F.make_dt_interval(mins=F.lit(grace_minutes))
    # The time span and the check-ins both come from this, so events are decoded once and repeats are gone.
    came = F.max(F.coalesce(F.col("event_type") == CHECK_IN, F.lit(False))).alias("checked_in")
    events = written(events.groupBy("client_id", "workplace_id", "ts").agg(came), "attendance_points")
    span = events.agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    judged = (
        silver.where(
            F.col("status").isin("ACTIVE", "COMPLETED") & F.col("client_id").isNotNull()
            & F.col("workplace_id").isNotNull() & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
        )
        .crossJoin(F.broadcast(span))
        .where((F.col("start_ts") >= F.col("_lo")) & (F.col("end_ts") <= F.col("_hi")))
    )
    keys = ["client_id", "workplace_id"]
    b = judged.select(
        *keys, (F.col("start_ts") - grace).alias("t"), F.lit(0).alias("kind"),
        "booking_id", "space_id", "start_ts", "end_ts", F.lit(None).cast("timestamp").alias("ci"),
    )
    c = events.where(
        F.col("checked_in") & F.col("client_id").isNotNull() & F.col("workplace_id").isNotNull()
    ).select(
        *keys, F.col("ts").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("booking_id"),
        F.lit(None).cast("string").alias("space_id"), F.lit(None).cast("timestamp").alias("start_ts"),
        F.lit(None).cast("timestamp").alias("end_ts"), F.col("ts").alias("ci"),
    )
    rows = b.unionByName(c).withColumn("day", F.to_date("t"))
    w = Window.partitionBy(*keys, "day").orderBy(F.col("t").desc(), F.col("kind").desc())
    scanned = rows.withColumns({
        "next_ci": F.last("ci", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "first_ci": F.min("ci").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    # The per-day first check-ins come from the same window operator, so both
    # branches read one exchange and the inputs are computed once.
    daily = scanned.select(*keys, "day", "first_ci").distinct()
    w_days = Window.partitionBy(*keys).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = daily.select(*keys, "day", F.last("first_ci", ignorenulls=True).over(w_days).alias("later_ci"))
    out = scanned.where(F.col("kind") == 0).drop("first_ci").join(later, [*keys, "day"], "left")
    first_ci = F.coalesce("next_ci", "later_ci")
    return out.select(
        "booking_id", "client_id", "workplace_id", "space_id", "start_ts", "end_ts",
        first_ci.alias("first_check_in_ts"),
        F.coalesce(first_ci <= F.col("end_ts"), F.lit(False)).alias("attended"),
    )


def no_shows_by_space_day(attendance: DataFrame) -> DataFrame:
    """Per space and UTC day of booking start: judged bookings, no-shows and their share
    (half-up to 3 decimals)."""
    from deskpulse.functions.money import half_up_ratio

    agg = attendance.groupBy("space_id", F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if(~F.col("attended")).alias("no_shows")
    )
    return agg.withColumn("no_show_rate", half_up_ratio("no_shows", "bookings", 3))
