"""How bookings and clients behave over time: cohorts, lapses and double bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.ordering import last_per_key


def retention_cohorts(silver: DataFrame) -> DataFrame:
    """Of the clients who first booked in a month, how many booked so many months later, and their share.

    Months are calendar months of ``created_at``; bookings without client or creation time are left out.
    """
    months = (
        silver.where("client_id is not null and created_at is not null")
        .groupBy("client_id")
        .agg(F.collect_set(F.to_date(F.date_trunc("month", "created_at"))).alias("months"))
    )
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("active_clients"))
    # One row per pair of months, so the window is small however many clients there are.
    size = F.first("active_clients").over(Window.partitionBy("cohort_month").orderBy("months_later"))
    return counts.withColumn("cohort_clients", size).select(
        "cohort_month", "months_later", "cohort_clients", "active_clients",
        (F.col("active_clients") / F.col("cohort_clients")).alias("retention"),
    )


def activity_lapses(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Registered clients whose newest feature snapshot shows no bookings after one that did.

    Returns the date of the last active snapshot and that of the first one after it.
    """
    others = [c for c in history.columns if c not in ("client_id", "event_timestamp")]
    snapshots = last_per_key(history, ["client_id", "event_timestamp"], others).where("bookings_30d is not null")
    registered = snapshots.join(profiles.select("client_id").distinct(), "client_id", "left_semi")
    last_active = F.max(F.when(F.col("bookings_30d") > 0, F.col("event_timestamp")))
    after = registered.withColumn("active", last_active.over(Window.partitionBy("client_id")))
    return (
        after.where(F.col("event_timestamp") > F.col("active"))
        .groupBy("client_id")
        .agg(F.to_date(F.max("active")).alias("last_active_date"), F.to_date(F.min("event_timestamp")).alias("lapsed_date"))
    )


def booking_conflicts(silver: DataFrame) -> DataFrame:
    """The spans of time in which two or more bookings that are not cancelled hold the same workplace.

    Starts and ends are summed per workplace and time before they are put in order, so a busy
    workplace costs as many rows as it has different times, not bookings.
    """
    live = silver.where("workplace_id is not null and start_ts < end_ts and not (status <=> 'CANCELLED')")
    change = [F.struct(F.col(c).alias("at"), F.lit(s).alias("starts"), F.lit(e).alias("ends")) for c, s, e in (("start_ts", 1, 0), ("end_ts", 0, 1))]
    changes = (
        live.select("workplace_id", F.explode(F.array(*change)).alias("change"))
        .groupBy("workplace_id", F.col("change.at").alias("at"))
        .agg(F.sum("change.starts").alias("starts"), F.sum("change.ends").alias("ends"))
    )
    order = Window.partitionBy("workplace_id").orderBy("at")
    held = changes.withColumn("held", F.sum(F.col("starts") - F.col("ends")).over(order))
    held = held.withColumns({"until": F.lead("at").over(order), "before": F.coalesce(F.lag("held").over(order), F.lit(0))})
    opens = (F.col("held") >= 2) & (F.col("before") < 2)
    spans = held.withColumn("span", F.sum(opens.cast("int")).over(order)).where("held >= 2")
    return spans.groupBy("workplace_id", "span").agg(
        F.min("at").alias("conflict_start"),
        F.max("until").alias("conflict_end"),
        # Those that hold it when the span opens, and those that start later in it.
        F.sum(F.when(F.col("before") < 2, F.col("held")).otherwise(F.col("starts"))).alias("bookings"),
        F.max("held").alias("max_at_once"),
    ).drop("span")
