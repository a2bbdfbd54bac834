"""Table history: status changes across loads, incremental merges, retention and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.ordering import last_per_key
from deskpulse.operators.cleaning import valid_booking
from deskpulse.sources import schemas


def status_transitions(loads: DataFrame) -> DataFrame:
    """How bookings change status between consecutive loads.

    One copy per booking and load date stands for that load (the copy sorting
    last on the other columns); consecutive copies with different status (NULL
    is a status, text exact) form a transition. Windows are per booking, so
    their partitions hold one booking's loads.
    """
    others = [c for c in schemas.BOOKING_LOAD.fieldNames() if c not in ("booking_id", "dt")]
    # One shuffle on booking_id serves both the per-load choice and the window.
    by_booking = loads.select(*schemas.BOOKING_LOAD.fieldNames()).repartition("booking_id")
    per_load = last_per_key(by_booking, ["booking_id", "dt"], others)
    w = Window.partitionBy("booking_id").orderBy("dt")
    steps = per_load.select(
        "booking_id", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
        F.row_number().over(w).alias("n"),
    ).where((F.col("n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("booking_id").alias("bookings")
    )


def load_changes(loads: DataFrame) -> DataFrame:
    """What each load changes in silver: per booking in it one copy, ``deleted`` if that is invalid.

    A load's changes do not depend on the loads before it. Times stay text: those of a copy that
    never reaches silver may be anything.
    """
    others = [c for c in schemas.BOOKING_LOAD.fieldNames() if c not in ("booking_id", "dt")]
    copies = last_per_key(loads.select(*schemas.BOOKING_LOAD.fieldNames()), ["booking_id", "dt"], others)
    return copies.withColumn("deleted", ~valid_booking())


def newest_rows(changes: DataFrame) -> DataFrame:
    """The copies that silver holds after all ``changes``: per booking the newest, unless that deletes it."""
    newest = last_per_key(changes, ["booking_id"], ["dt"])
    return newest.where(~F.col("deleted")).select(*schemas.BOOKING_LOAD.fieldNames())


def retention_split(loads: DataFrame, dataset: str, as_of, days: int = 365) -> DataFrame:
    """Row count per load date with ``live = dt > as_of - days``; nothing is deleted."""
    cutoff = F.date_sub(F.lit(str(as_of)).cast("date"), days)
    return loads.groupBy("dt").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(dataset).alias("dataset"), "dt", "rows", (F.col("dt") > cutoff).alias("live")
    )


def lineage_edges(sources: dict[str, DataFrame], target: str, job: str, run_id: str, captured_at=None) -> DataFrame:
    """Which source fed ``target`` in a run, with the rows read from each.

    ``sources`` maps a source name to the DataFrame read from it; each is
    counted by one partial aggregate, and the edges are unioned.
    """
    when = F.current_timestamp() if captured_at is None else F.lit(captured_at).cast("timestamp")
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(run_id).alias("run_id"), F.lit(job).alias("job"), F.lit(name).alias("source"),
            F.lit(target).alias("target"), "rows", when.alias("captured_at"),
        )
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_lineage(log: str, sources: dict[str, DataFrame], target: str, job: str, run_id: str) -> None:
    """Append the ``lineage_edges`` of a step that has just written ``target`` to the log.

    The sources should be stored tables: their rows are then counted from the files' footers.
    """
    lineage_edges(sources, target, job, run_id).coalesce(1).write.mode("append").parquet(log)


def booking_versions(copies: DataFrame) -> DataFrame:
    """How long each state of a booking held: its values with valid_from and valid_to (NULL: still).

    ``copies`` has one row per booking and load date, ``deleted`` if silver does not hold the booking
    after that load. Equal copies that follow each other are one version.
    """
    values = [c for c in schemas.SILVER_BOOKING.fieldNames() if c != "dt"]
    by_load = Window.partitionBy("booking_id").orderBy("dt")
    state = F.when(~F.col("deleted"), F.struct(*values))
    marked = copies.withColumn("_state", state).withColumn("_before", F.lag("_state").over(by_load))
    changed = marked.where(~F.col("_state").eqNullSafe(F.col("_before")))
    ended = changed.withColumn("valid_to", F.lead("dt").over(by_load))
    return ended.where(~F.col("deleted")).select(*values, F.col("dt").alias("valid_from"), "valid_to")
