"""Tables laid out along a space-filling curve, so that a filter on any of several columns skips files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A column's values are told apart by 2^6 ranges that hold about as many rows each.
RANGE_BITS = 6
#: The ranges are taken from this many random rows. They decide where a row lies, never whether it is written.
SAMPLE_ROWS = 4096


def write_along_curve(df: DataFrame, keys: Sequence[str], path: str, files: int) -> None:
    """Write ``df`` to a new folder as about ``files`` Parquet files of equal size, each with a narrow range of every key.

    Sorting by one key after another narrows only the first; here rows follow a Z-order curve
    through the ranges of all ``keys``, so the minima and maxima in the files' footers rule most files
    out for a filter on any one of them. Rows of one hot value are spread over as many files as they
    fill. NULLs come first. ``df`` is computed three times (sample, file borders, rows): pass a stored table.
    """
    place = curve_position(df, keys)
    placed = df.select(F.struct("*").alias("row"), place.alias("place"))
    order = ["place", *(F.col("row").getField(k) for k in keys)]
    placed.repartitionByRange(files, *order).sortWithinPartitions(*order).select("row.*").write.parquet(path)


def curve_position(df: DataFrame, keys: Sequence[str]) -> Column:
    """Where a row of ``df`` lies on the Z-order curve through the ranges of ``keys``."""
    sample = df.select(*keys).orderBy(F.rand(0)).limit(SAMPLE_ROWS).collect()
    position = F.lit(0).cast("long")
    for i, key in enumerate(keys):
        # NaN is greater than any border in Spark, but can't be sorted here.
        values = sorted(row[i] for row in sample if row[i] is not None and row[i] == row[i])
        if not values:
            continue
        borders = [F.lit(values[len(values) * n >> RANGE_BITS]) for n in range(1, 1 << RANGE_BITS)]
        passed = F.size(F.filter(F.array(*borders), lambda border: border <= F.col(key)))
        spread = [_spread(n, len(keys), len(keys) - 1 - i) for n in range(1 << RANGE_BITS)]
        position += F.element_at(F.array(*[F.lit(n).cast("long") for n in spread]), passed + 1)
    return position


def _spread(number: int, step: int, offset: int) -> int:
    """``number`` with its bits ``step`` places apart, the lowest at ``offset``."""
    return sum((number >> bit & 1) << bit * step + offset for bit in range(RANGE_BITS))


def files_by_value(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per combination of ``columns`` in a stored table: its rows, and how many files hold any of them."""
    per_file = table.groupBy(*columns, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*columns).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))
