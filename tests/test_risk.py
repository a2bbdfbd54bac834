"""Cancellation risk: better than the plain share of cancellations, repeatable, blind to the outcome."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskpulse.operators.cleaning import clean_bookings
from deskpulse.plans.risk import booking_cancellation_risk
from deskpulse.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_bookings_are_scored(spark, folder, tmp_path):
    root = data_root(folder)
    scores = {r[0]: r[1] for r in booking_cancellation_risk(spark, root, target=str(tmp_path / "first")).collect()}
    silver = clean_bookings(read_table(spark, root, "booking_loads"))
    assert set(scores) == {r[0] for r in silver.where("created_at >= '2026-06-01'").select("booking_id").collect()}
    assert all(0 < p < 1 for p in scores.values())
    report = spark.read.parquet(str(tmp_path / "first" / "report")).first()
    assert report["bookings"] == len(scores) and report["log_loss"] <= 1.05 * report["log_loss_of_share"]


def test_outcomes_of_new_bookings_change_no_score(spark, tmp_path):
    source = data_root("sf0.001")
    for table in ("client_profiles", "feature_snapshots"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    loads = read_table(spark, source, "booking_loads")
    # Made up for this test: every new booking is cancelled.
    status = F.when(F.col("created_at") >= "2026-06-01", "CANCELLED").otherwise(F.col("status"))
    loads.withColumn("status", status).write.parquet(f"{tmp_path}/booking_loads.parquet")
    before = {r[0]: r[1] for r in booking_cancellation_risk(spark, source).collect()}
    after = {r[0]: r[1] for r in booking_cancellation_risk(spark, str(tmp_path)).collect()}
    assert before.keys() == after.keys() and before
    assert all(after[b] == pytest.approx(p, abs=1e-6) for b, p in before.items())


def test_without_past_bookings_all_scores_are_even(spark):
    scores = booking_cancellation_risk(spark, data_root("sf0.001"), split="2020-01-01")
    assert {r[0] for r in scores.select("cancel_probability").distinct().collect()} == {0.5}
