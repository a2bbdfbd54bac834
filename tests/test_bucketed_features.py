"""The online feature table in buckets: merged without a shuffle, looked up in one bucket, equal to the plain one."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from deskpulse.operators.features import merge_online
from deskpulse.plans import features
from deskpulse.session import prepare_session, run_dir
from deskpulse.sources import files
from deskpulse.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_root


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bucketed_table_equals_the_plain_one(spark, folder):
    prepare_session(spark)
    history = read_table(spark, data_root(folder), "feature_snapshots")
    online = features.materialize_bucketed(spark, history, features.MATERIALIZE_RANGES, 8)
    plain = features.feature_materialization(spark, data_root(folder)).where(F.col("client_id").isNotNull())
    assert_same_rows(online.select(*plain.columns).collect(), plain.collect())
    # Spark skips other buckets' files in any scan, but names the number only in one that keeps buckets apart.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    lookup = plan(online.where(F.col("client_id") == "C000000001"))
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 8" in lookup


def test_merge_takes_newer_rows_without_a_shuffle(spark):
    prepare_session(spark)
    old = [("a", 1, 1.0), ("b", 5, 1.0), ("c", 3, math.nan), ("d", 3, None), ("e", 1, 0.0), (None, 1, 0.0)]
    new = [("a", 2, 0.0), ("b", 4, 9.0), ("c", 3, 1.0), ("d", 3, math.nan), ("f", 1, None), (None, 2, 0.0)]
    tables = []
    for i, rows in enumerate([old, new]):
        df = spark.createDataFrame(rows, "client_id string, t int, value double")
        df = df.select("client_id", F.timestamp_seconds("t").alias("event_timestamp"), "value")
        path = run_dir(spark, "bucketed_test")
        tables.append(files.write_bucketed(df, "client_id", f"bucketed_test_{path[-32:]}", path, 4))
    merged = merge_online(*tables)
    assert "Exchange" not in plan(merged)
    got = merged.select("client_id", F.unix_seconds("event_timestamp"), "value").collect()
    want = [("a", 2, 0.0), ("b", 5, 1.0), ("c", 3, 1.0), ("d", 3, math.nan), ("e", 1, 0.0), ("f", 1, None)]
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_client_asked_for_gets_its_newest_features(spark, folder):
    root = data_root(folder)
    known = {r["client_id"]: r for r in features.feature_materialization(spark, root).collect()}
    asked = {r[0] for r in read_table(spark, root, "feature_lookups").select("client_id").collect()} - {None}
    got = features.online_features_served(spark, root).collect()
    assert sorted(r["client_id"] for r in got) == sorted(asked)
    for row in got:
        want = known.get(row["client_id"])
        assert row["bookings_30d"] == (want and want["bookings_30d"]), row
        assert row["event_timestamp"] == (want and want["event_timestamp"]), row
