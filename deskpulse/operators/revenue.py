"""The denormalized revenue fact and the named measures over it.

Measures are plain ``Column`` aggregates; a metric query is
``where -> groupBy(dimensions) -> agg(measures)``. Money sums are whole cents
(exact, order-independent) converted to double at the end.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.events import CANCELLED, scaled_pct
from deskpulse.functions.money import (
    cents_to_double,
    exact_mean_money,
    half_up_ratio,
    to_cents,
)
from deskpulse.functions.time import week_start
from deskpulse.operators.profiles import client_attributes
from deskpulse.session import written
from deskpulse.sources import schemas

DEFAULT_RUN_DATE = "2026-06-30"


def booking_revenue_fact(silver: DataFrame, profiles: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Each clean booking with its client's segment and city, stamped ``event_date = run_date``.

    The client attributes (one row per client) grow with the data, so no
    broadcast is forced: AQE broadcasts them when their measured shuffle size
    is small. Otherwise the join shuffles on client_id; the attributes are written
    out first, so that AQE can split a client that owns a large share of bookings.
    """
    attrs = written(client_attributes(profiles).select("client_id", "segment", "city"), "client_attributes")
    if isinstance(run_date, Column):
        event_date = run_date.cast("date")
    else:
        if isinstance(run_date, _dt.date):
            run_date = run_date.isoformat()
        event_date = F.lit(str(run_date)).cast("date")
    return (
        silver.join(attrs, "client_id", "left")
        .withColumn("event_date", event_date)
        .select(*schemas.REVENUE_FACT.fieldNames())
    )


# --- measures ------------------------------------------------------------------------------

def revenue_cents() -> Column:
    return F.sum(to_cents("total_price"))


def total_revenue() -> Column:
    """Sum of total_price, exact to the cent; NULL when no price."""
    return cents_to_double(revenue_cents())


def booking_count() -> Column:
    """Fact rows that have a client."""
    return F.count("client_id")


def client_count() -> Column:
    """Distinct non-NULL clients; not additive across groups."""
    return F.count_distinct("client_id")


def mean_booking_value() -> Column:
    """Mean of non-NULL prices, exact then converted; unrounded."""
    return exact_mean_money(revenue_cents(), F.count(to_cents("total_price")))


MEASURES = {
    "total_revenue": total_revenue,
    "booking_count": booking_count,
    "client_count": client_count,
    "mean_booking_value": mean_booking_value,
}


def booking_metrics(fact: DataFrame, measures: list[str], by: list[str], where: Column | None = None) -> DataFrame:
    """Named measures by any dimensions of the fact, with an optional filter."""
    if where is not None:
        fact = fact.where(where)
    return fact.groupBy(*by).agg(*[MEASURES[m]().alias(m) for m in measures])


def revenue_by_segment(fact: DataFrame) -> DataFrame:
    """``(label, value, clients)`` per segment; value 0 when no price."""
    return fact.groupBy("segment").agg(
        F.coalesce(total_revenue(), F.lit(0.0)).alias("value"), client_count().alias("clients")
    ).select(F.col("segment").alias("label"), "value", "clients")


def segment_drilldown(fact: DataFrame, segment: str = "corporate") -> DataFrame:
    """The same measures per space within one segment (exact match)."""
    return fact.where(F.col("segment") == F.lit(segment)).groupBy("space_id").agg(
        F.coalesce(total_revenue(), F.lit(0.0)).alias("value"), client_count().alias("clients")
    ).select(F.col("space_id").alias("label"), "value", "clients")


def revenue_by_city(fact: DataFrame) -> DataFrame:
    return booking_metrics(fact, ["total_revenue", "booking_count", "client_count"], ["city"])


def bookings_by_space_status(fact: DataFrame) -> DataFrame:
    return booking_metrics(
        fact,
        ["booking_count", "total_revenue", "mean_booking_value", "client_count"],
        ["space_id", "workplace_type", "status"],
    )


def cancellation_by_segment_city(fact: DataFrame) -> DataFrame:
    """Share of cancelled bookings (half-up, 3 decimals) and cancelled revenue per segment and city."""
    cancelled = F.col("status") == F.lit(CANCELLED)
    agg = fact.groupBy("segment", "city").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(cancelled).alias("cancelled"),
        F.sum(F.when(cancelled, to_cents("total_price"))).alias("cancelled_cents"),
    )
    return agg.select(
        "segment", "city", "bookings", "cancelled",
        half_up_ratio("cancelled", "bookings", 3).alias("cancel_rate"),
        F.coalesce(cents_to_double("cancelled_cents"), F.lit(0.0)).alias("cancelled_revenue"),
    )


def top_spaces_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` spaces with the highest revenue, ranked 1..k (ties by space_id).

    ``orderBy + limit`` runs as a per-partition top-k and a merge of k rows per
    partition; only the final k rows are numbered.
    """
    per_space = fact.where(F.col("space_id").isNotNull()).groupBy("space_id").agg(revenue_cents().alias("cents"))
    top = per_space.orderBy(F.col("cents").desc_nulls_last(), F.col("space_id").asc()).limit(k)
    w = Window.orderBy(F.col("cents").desc_nulls_last(), F.col("space_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "space_id", cents_to_double("cents").alias("revenue")
    ).orderBy("rank")


def weekly_revenue_by_segment(silver: DataFrame, profiles: DataFrame) -> DataFrame:
    """Revenue, bookings and distinct clients per week of booking start and segment."""
    attrs = written(client_attributes(profiles).select("client_id", "segment"), "client_attributes")
    rows = silver.where(F.col("start_ts").isNotNull()).join(attrs, "client_id", "left")
    return rows.groupBy(week_start(F.to_date("start_ts")).alias("week_start"), "segment").agg(
        total_revenue().alias("revenue"), F.count(F.lit(1)).alias("bookings"), client_count().alias("clients")
    )


def booking_demand_by_day_type(silver: DataFrame) -> DataFrame:
    """Non-cancelled bookings, booked hours and revenue per day of use and workplace type."""
    rows = silver.where(F.col("start_ts").isNotNull() & ~F.col("status").eqNullSafe(F.lit(CANCELLED)))
    return rows.groupBy(F.to_date("start_ts").alias("day"), "workplace_type").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("hours").alias("booked_hours"),
        total_revenue().alias("revenue"),
    )


def segment_summary(features: DataFrame) -> DataFrame:
    """Per segment: plain mean of client average values (unrounded), client count, revenue,
    and a bar width relative to the largest mean. Sorted by segment."""
    agg = features.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.sum(to_cents("avg_booking_value_30d")).alias("avg_cents"),
        F.count(F.lit(1)).alias("client_count"),
        F.sum(to_cents("total_revenue_30d")).alias("revenue_cents"),
    )
    agg = agg.select(
        "segment",
        exact_mean_money("avg_cents", "client_count").alias("avg_booking_value"),
        "client_count",
        cents_to_double("revenue_cents").alias("revenue"),
    )
    return with_share_of_max(agg, "avg_booking_value").orderBy("segment")


def with_share_of_max(df: DataFrame, column: str, out: str = "bar_pct") -> DataFrame:
    """Adds ``100 * column / max(max(column), 1)`` rounded half-even.

    The maximum is a one-row global aggregate joined back by a broadcast
    nested-loop join, so no window funnels the rows through one task.
    """
    top = df.agg(F.max(column).alias("_largest"))
    return df.crossJoin(F.broadcast(top)).withColumn(out, scaled_pct(column, "_largest")).drop("_largest")


def metrics_over_time(
    fact: DataFrame, measures: list[str], time_col: str, grain: str, between: tuple | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """Named measures per ``grain`` bucket of a time column (``day``, ``week``, ``month``...),
    optionally within an inclusive ``between`` range, and by further dimensions."""
    rows = fact
    if between is not None:
        lo, hi = between
        rows = rows.where((F.col(time_col) >= F.lit(lo).cast("timestamp")) & (F.col(time_col) <= F.lit(hi).cast("timestamp")))
    bucket = F.date_trunc(grain, F.col(time_col)).alias(f"{time_col}_{grain}")
    return rows.groupBy(bucket, *(by or [])).agg(*[MEASURES[m]().alias(m) for m in measures])


CUBE_DIMENSIONS = ["segment", "city", "space_id", "workplace_type", "status"]


def booking_metrics_cube(fact: DataFrame) -> DataFrame:
    """The booking measures for every subset of ``CUBE_DIMENSIONS``, named in ``dimensions``.

    Columns outside a row's subset are NULL; inside it NULL is a value like any other. Bookings are
    first added up per client and combination of all dimensions, so a row is copied to the subsets
    only once for many bookings.
    """
    cents = to_cents("total_price")
    per_client = fact.groupBy(*CUBE_DIMENSIONS, "client_id").agg(
        F.sum(cents).alias("cents"), F.count(cents).alias("priced"), F.count("client_id").alias("bookings")
    )
    named = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS]
    cube = per_client.cube(*CUBE_DIMENSIONS).agg(
        F.concat_ws(",", *named).alias("dimensions"),
        F.sum("cents").alias("cents"),
        F.sum("priced").alias("priced"),
        F.sum("bookings").alias("booking_count"),
        F.count_distinct("client_id").alias("client_count"),
    )
    # Over an empty fact the grand total would still be a row.
    return cube.where(F.col("booking_count").isNotNull()).select(
        "dimensions", *CUBE_DIMENSIONS, cents_to_double("cents").alias("total_revenue"),
        exact_mean_money("cents", "priced").alias("mean_booking_value"), "booking_count", "client_count",
    )
