"""Landed files through the gates: CSV booking loads and booking events in JSON arrays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.plans.quality import QualityGateError, ingest_booking_csv, ingest_booking_events
from deskpulse.sources import files, schemas
from deskpulse.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_root
from tests.landing import land_csv, land_json

FEEDS = [
    ("booking_loads", land_csv, ingest_booking_csv, schemas.BOOKING_LOAD),
    ("booking_events", land_json, ingest_booking_events, schemas.BOOKING_EVENT_LOAD),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(("table", "land", "ingest", "schema"), FEEDS, ids=["csv", "json"])
def test_bronze_holds_the_passing_loads_as_they_were(spark, tmp_path, folder, table, land, ingest, schema):
    rows = read_table(spark, data_root(folder), table)
    checks = ingest(spark, land(rows), str(tmp_path), raise_on_failure=False)
    passed = {r["dt"] for r in checks.where("load_passed").collect()}
    assert set(files.list_partition_values(spark, f"{tmp_path}/bronze", "dt")) == {str(d) for d in passed}
    if passed:
        bronze = files.read_partitioned(spark, f"{tmp_path}/bronze", schema)
        assert_same_rows(bronze.collect(), rows.where(F.col("dt").isin(passed)).collect())


@pytest.mark.parametrize(("table", "land", "ingest", "schema"), FEEDS, ids=["csv", "json"])
def test_one_error_lists_every_failed_rule_after_the_report(spark, tmp_path, table, land, ingest, schema):
    rows = read_table(spark, data_root("odd"), table)
    landing = land(rows)
    failed = ingest(spark, landing, f"{tmp_path}/quiet", raise_on_failure=False).where("not success").collect()
    assert failed
    with pytest.raises(QualityGateError) as error:
        ingest(spark, landing, f"{tmp_path}/loud")
    assert all(f"{r['dt']}: {r['rule']} ({r['unexpected_count']} unexpected)" in str(error.value) for r in failed)
    assert spark.read.json(f"{tmp_path}/loud/reports").count() == rows.select("dt").distinct().count()


def test_csv_text_is_read_as_it_was_written(spark):
    # Made-up bookings with commas, quotes, line breaks and empty text.
    texts = [' a, "b"', "line\r\nbreak\\", "", None, '"']
    values = [(t, t, t, t, t, t, t, t, 1.5, float("nan"), None, t) for t in texts]
    rows = spark.createDataFrame(values, schemas.BOOKING).withColumn("dt", F.lit("2026-01-02").cast("date"))
    landed = files.read_csv_typed(spark, land_csv(rows), schemas.BOOKING)
    assert_same_rows(landed.collect(), rows.collect())


def test_csv_with_swapped_columns_fails(spark, tmp_path):
    # A made-up load whose header swaps two columns.
    rows = spark.createDataFrame([("C1", "B1")], "client_id string, booking_id string")
    rows.write.option("header", True).csv(f"{tmp_path}/swapped")
    with pytest.raises(Exception, match="header"):
        files.read_csv_typed(spark, f"{tmp_path}/swapped", StructType(schemas.BOOKING.fields[:2])).collect()
