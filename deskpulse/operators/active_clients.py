"""Active clients of any range of dates, from one mergeable summary per space and date.

A summary is a HyperLogLog sketch: merging those of several dates counts each client once. With
2^16 registers an estimate is off by 0.4 % on average, and small numbers are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOG_REGISTERS = 16


def client_summaries(events: DataFrame) -> DataFrame:
    """Per space (NULL its own) and UTC date with events of known clients: a sketch of the clients."""
    # Sketches leave out empty text, so ids are hashed first.
    clients = F.hll_sketch_agg(F.xxhash64("client_id"), LOG_REGISTERS).alias("clients")
    return events.where(F.col("client_id").isNotNull()).groupBy("space_id", F.to_date("ts").alias("day")).agg(clients)


def trailing_active_clients(summaries: DataFrame, spans: Sequence[int] = (7, 28)) -> DataFrame:
    """Per space and day: the number of clients active in the ``spans`` of days that end with it, as active_Nd.

    Days run from a space's first date to the latest one of all spaces, those without events in the
    longest span left out. Windows hold one row per day of a space.
    """
    latest = summaries.agg(F.max("day").alias("latest"))
    reached = F.explode(F.sequence("day", F.least("latest", F.date_add("day", max(spans) - 1)))).alias("day")
    covered = summaries.select("space_id", "day").crossJoin(F.broadcast(latest)).select("space_id", reached).distinct()
    days = summaries.select("space_id", "day", "clients").unionByName(covered, allowMissingColumns=True)
    days = days.groupBy("space_id", "day").agg(F.first("clients", ignorenulls=True).alias("clients"))
    until = Window.partitionBy("space_id").orderBy(F.unix_date("day"))
    active = [
        F.hll_sketch_estimate(F.hll_union_agg("clients").over(until.rangeBetween(1 - n, 0))).cast("double").alias(f"active_{n}d")
        for n in spans
    ]
    return days.select("space_id", "day", *active)
