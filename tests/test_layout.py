"""Tables written along a space-filling curve: whole, and with files that filters can skip."""

from __future__ import annotations

import glob
import math
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskpulse.plans import events
from deskpulse.sources import layout
from tests.compare import assert_same_rows
from tests.conftest import data_root


def files_to_read(path, column, value):
    """How many files of a table have a range of ``column`` that holds ``value``, by their footers; and all files."""
    read, found = 0, glob.glob(f"{path}/*.parquet")
    for file in found:
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.names.index(column)
        ranges = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
        read += any(r.has_min_max and r.min <= value <= r.max for r in ranges)
    return read, len(found)


def test_a_filter_on_any_key_skips_most_files(spark, tmp_path):
    rows = spark.range(60_000).select(
        (F.hash("id", F.lit(1)) % 500).alias("a"),
        F.concat(F.lit("zone "), F.format_string("%03d", F.abs(F.hash("id", F.lit(2)) % 300))).alias("b"),
        "id",
    )
    layout.write_along_curve(rows, ["a", "b"], str(tmp_path / "t"), 64)
    for column, value in [("a", 17), ("a", -480), ("b", "zone 120"), ("b", "zone 299")]:
        read, every = files_to_read(tmp_path / "t", column, value)
        assert every == 64 and 0 < read <= 20, (column, value, read)
    assert_same_rows(spark.read.parquet(str(tmp_path / "t")).collect(), rows.collect())


def test_odd_rows_are_written_whole(spark, tmp_path):
    day = datetime(2026, 6, 1)
    rows = [(None, None, None), (math.nan, "", day), (0.5, "Ü", None), (None, "a", day + timedelta(hours=1))]
    table = spark.createDataFrame(rows * 3 + [(1.0, "hot", day)] * 500, "place double, row string, at timestamp")
    layout.write_along_curve(table, ["place", "row", "at"], str(tmp_path / "t"), 4)
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert stored.columns == table.columns
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, table.collect()))
    layout.write_along_curve(table.limit(0), ["place", "row"], str(tmp_path / "none"), 4)
    assert spark.read.schema(table.schema).parquet(str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_readers_of_one_zone_skip_most_files(spark, folder, tmp_path):
    root = data_root(folder)
    got = events.occupancy_file_layout(spark, root, str(tmp_path / "t")).collect()
    windows = events.occupancy_sliding_batch(spark, root)
    want = windows.groupBy("space_id", "zone").agg(F.count(F.lit(1)).alias("rows"))
    assert_same_rows([row[:3] for row in got], [tuple(row) for row in want.collect()])
    every = len(glob.glob(f"{tmp_path}/t/*.parquet"))
    zones = {row["zone"] for row in got if row["zone"] is not None}
    read = [files_to_read(tmp_path / "t", "zone", zone)[0] for zone in zones]
    assert sum(read) / len(read) < every / 2
