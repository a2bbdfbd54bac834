"""Client and workplace dimensions: one row per key from dirty exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.ordering import last_per_key


def client_attributes(profiles: DataFrame) -> DataFrame:
    """One row per client_id: the profile row sorting last by segment, city, registered_at
    (code points, NULL lowest). Values are kept as stored (no trimming or case folding)."""
    return last_per_key(
        profiles.select("client_id", "segment", "city", "registered_at"),
        ["client_id"],
        ["segment", "city", "registered_at"],
    )


def workplace_locations(workplaces: DataFrame) -> DataFrame:
    """One row per workplace_id with its space and zone: exact repeats count once, and
    among different rows the one sorting last by space_id, zone (NULL lowest) applies."""
    return last_per_key(workplaces.select("workplace_id", "space_id", "zone"), ["workplace_id"], ["space_id", "zone"])


def zone_capacity(workplaces: DataFrame) -> DataFrame:
    """Seats per (space_id, zone): capacity summed over distinct workplace rows, NULL ignored;
    NULL when no row of the zone has a capacity."""
    return (
        workplaces.distinct()
        .groupBy("space_id", "zone")
        .agg(F.sum("capacity").cast("long").alias("capacity"))
    )


def conform_clients(exported: DataFrame) -> DataFrame:
    """One conformed row per client of an export whose columns are all text.

    segment and city lose white space of any kind at both ends, segment is lower-cased and empty text
    becomes NULL; registered_at becomes a date if it is a real one written yyyy-MM-dd, else NULL. Of a
    client's conformed rows the one sorting last is kept (code points, NULL lowest); ``versions`` is how
    many different ones there are.
    """
    def trimmed(c: str) -> Column:
        text = F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")
        return F.when(text != "", text)

    day = F.when(F.col("registered_at").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.col("registered_at").try_cast("date"))
    rows = exported.select("client_id", F.lower(trimmed("segment")).alias("segment"), trimmed("city").alias("city"), day.alias("registered_at"))
    newest = F.max(F.struct("segment", "city", "registered_at")).alias("newest")
    return rows.distinct().groupBy("client_id").agg(newest, F.count(F.lit(1)).alias("versions")).select("client_id", "newest.*", "versions")
