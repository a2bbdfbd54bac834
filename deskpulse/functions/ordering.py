"""Choosing one row per key by a total order over its columns.

Several jobs keep "the copy sorting last": the newest load of a booking, the
newest snapshot of a client, the profile row sorting last by its attributes.
Each is expressed as ``max(struct(sort keys..., payload...))`` per key, which
Spark evaluates as a partial aggregate before the shuffle and a final one
after it. Repeated copies of a hot key collapse inside each map task, and no
task ever holds all rows of a key at once (unlike a window with row_number).

Spark orders structs field by field with NULL lowest and compares strings by
UTF-8 bytes, i.e. by code point. NaN, however, sorts above every number, so
doubles enter the sort key with NaN mapped to NULL, followed by a NaN flag that
only breaks the remaining tie between NULL and NaN. The row is put together from
its sort key again, so the shuffle carries each column once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def sort_fields(df: DataFrame, order_by: Sequence[str]) -> list[Column]:
    """Struct fields that order rows by ``order_by`` with NULL and NaN lowest."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    flags: list[Column] = []
    for i, name in enumerate(order_by):
        c = F.col(name)
        if isinstance(types[name], (DoubleType, FloatType)):
            fields.append(F.when(~F.isnan(c), c).alias(f"k{i}"))
            flags.append(F.isnan(c).alias(f"n{i}"))
        else:
            fields.append(c.alias(f"k{i}"))
    return fields + flags


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    drop_null_keys: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row sorting last on ``order_by`` (default: every other
    column in table order), NULL and NaN lowest. Column order is preserved.

    Rows whose sort columns are all equal are identical on those columns; the
    remaining columns (if ``order_by`` is narrower) then come from one of them.
    """
    keys = list(keys)
    columns = df.columns
    if order_by is None:
        order_by = [c for c in columns if c not in keys]
    order_by = list(order_by)
    others = [c for c in columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*sort_fields(df, order_by), *[F.col(c).alias(f"r{i}") for i, c in enumerate(others)])).alias("best")
    types = {f.name: f.dataType for f in df.schema.fields}
    chosen = {c: F.col(f"best.r{i}") for i, c in enumerate(others)}
    for i, name in enumerate(order_by):
        value = F.col(f"best.k{i}")
        if isinstance(types[name], (DoubleType, FloatType)):
            value = F.when(F.col(f"best.n{i}"), F.lit(float("nan")).cast(types[name])).otherwise(value)
        chosen[name] = value
    source = df
    if drop_null_keys:
        for k in keys:
            source = source.where(F.col(k).isNotNull())
    out = source.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else chosen[c].alias(c) for c in columns])
