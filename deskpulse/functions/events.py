"""Column expressions for workplace events and bookings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECK_IN = "check_in"
CHECK_OUT = "check_out"
CANCELLED = "CANCELLED"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def people_delta(event_type: Column | str) -> Column:
    """+1 for exactly ``check_in``, -1 for exactly ``check_out``, 0 otherwise (NULL included)."""
    t = _col(event_type)
    return F.when(t == CHECK_IN, 1).when(t == CHECK_OUT, -1).otherwise(0).cast("int")


def is_cancelled(status: Column | str) -> Column:
    """1 when the status is exactly CANCELLED, else 0 (NULL status counts as not cancelled)."""
    return F.coalesce((_col(status) == CANCELLED).cast("long"), F.lit(0).cast("long"))


def zone_label(space_id: Column | str, zone: Column | str) -> Column:
    """``space / zone``; NULL when either part is NULL."""
    return F.concat(_col(space_id), F.lit(" / "), _col(zone))


def scaled_pct(x: Column | str, largest: Column | str) -> Column:
    """``100 * x / max(largest, 1)`` rounded half-even to a whole number."""
    return F.bround(_col(x) * 100.0 / F.greatest(_col(largest).cast("double"), F.lit(1.0)), 0).cast("long")
