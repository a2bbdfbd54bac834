"""Bronze to silver: one current, valid, typed row per booking.

Each daily load re-sends bookings whose status changed, so bronze holds several
copies of most bookings. Silver keeps, per booking id, the copy from the newest
load (ties broken by the other columns, NULL and NaN lowest), *then* drops it if
it is invalid: a booking whose newest copy is invalid disappears even when an
older copy was valid. Reversing the two steps would resurrect stale copies, so
the filter is never moved below the deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from deskpulse.functions.money import clean_double
from deskpulse.functions.ordering import last_per_key
from deskpulse.functions.time import parse_iso_strict
from deskpulse.sources import schemas

BOOKING_TIME_COLUMNS = ("start_ts", "end_ts", "created_at")


def latest_copy_per_booking(loads: DataFrame) -> DataFrame:
    """Per booking_id, the copy with the latest ``dt``; ties by the other columns in table order."""
    others = [c for c in loads.columns if c not in ("booking_id", "dt")]
    return last_per_key(loads, ["booking_id"], ["dt", *others])


def valid_booking(require_hours: bool = True) -> Column:
    """``total_price >= 0`` and (optionally) ``hours > 0``; NULL and NaN fail."""
    ok = clean_double("total_price") >= 0
    if require_hours:
        ok = ok & (clean_double("hours") > 0)
    return F.coalesce(ok, F.lit(False))


def filter_valid_bookings(df: DataFrame, require_hours: bool = True) -> DataFrame:
    return df.where(valid_booking(require_hours))


def parse_booking_times(df: DataFrame, columns=BOOKING_TIME_COLUMNS) -> DataFrame:
    """Parse ISO-8601 text times to instants; text that is not ISO-8601 fails the query.

    Columns that are already timestamps pass through, so silver can be rebuilt
    from its own output.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({
        c: parse_iso_strict(c, c) if isinstance(types[c], StringType) else F.col(c).cast("timestamp")
        for c in columns
    })


def clean_bookings(loads: DataFrame, require_hours: bool = True) -> DataFrame:
    """Silver bookings from bronze loads: latest copy, validity filter, parsed times.

    One shuffle (on booking_id) with map-side collapsing of repeated copies.
    """
    latest = latest_copy_per_booking(loads.select(*schemas.BOOKING_LOAD.fieldNames()))
    valid = filter_valid_bookings(latest, require_hours)
    return parse_booking_times(valid).select(*schemas.SILVER_BOOKING.fieldNames())


def bookings_as_of(loads: DataFrame, as_of_dt) -> DataFrame:
    """Silver as it stood after load date ``as_of_dt``: only loads with ``dt <= as_of_dt``.

    The ``dt`` filter sits below the deduplication, so later loads have no
    influence, and on a ``dt``-partitioned bronze it prunes whole partitions.
    """
    return clean_bookings(loads.where(F.col("dt") <= F.lit(as_of_dt).cast("date")))
