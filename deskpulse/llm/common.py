"""Helpers shared by the training-data operations."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.session import run_dir, shuffle_after_unions

#: Texts go to Python functions in batches of about this many bytes, however long they are.
BATCH_BYTES = 4 << 20
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in folder ``root``, in a session that groups unions whole."""
    shuffle_after_unions(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts the lineage durably: a lost executor costs a re-read, not a recomputation,
    and what was computed once is not computed again by later branches.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting the bytes of a batch that its session hands to Python functions.

    Spark's usual limit is a number of rows, which very long texts turn into any amount of memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def release_memory() -> None:
    """Return what a Python process has freed to the system.

    Spark keeps these processes for later stages, which would else find the memory of all earlier ones taken.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some systems have it
    if trim:
        trim(0)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def text_key(text: Column) -> Column:
    """A 64-bit digest of a text; with a document's id it names the document's row."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def stored_in_order(df: DataFrame, name: str) -> DataFrame:
    """``stored`` with the partition and the place that each row had when it was written, for ``numbered``."""
    return stored(df.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), name)


def numbered(df: DataFrame, group: str, name: str) -> DataFrame:
    """``df``, which comes from ``stored_in_order``, with a column ``name`` that numbers the rows of each ``group`` from 0 without gaps.

    Rows are first numbered inside each partition they were written in, then shifted by how many rows of the
    group the earlier partitions hold, so a group of any size is spread over many tasks.
    """
    counts = df.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("_group"),
        F.col("_part").alias("_of"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy(group, "_part").orderBy("_at")
    return (
        df.withColumn("_n", F.row_number().over(inside) - 1)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(name, (F.col("_start") + F.col("_n")).cast("long"))
        .drop("_part", "_at", "_group", "_of", "_start", "_n")
    )


def text_blocks(text: str, size: int) -> Iterator[str]:
    """``text`` in blocks of about ``size`` characters that end after a space or line feed.

    A stretch without either is never cut, so joining the blocks gives the text again and no
    word is in two of them.
    """
    start = 0
    while len(text) - start > size:
        cut = max(text.rfind(" ", start, start + size), text.rfind("\n", start, start + size)) + 1
        if cut <= start:
            ends = [e for e in (text.find(" ", start + size), text.find("\n", start + size)) if e >= 0]
            if not ends:
                break
            cut = min(ends) + 1
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text
