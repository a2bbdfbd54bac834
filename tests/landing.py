"""Lands table rows as the files that ingestion reads, and ingests them."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.plans.quality import ingest_booking_csv, ingest_booking_events
from deskpulse.sources import schemas
from deskpulse.sources.tables import read_table


def land_csv(loads: DataFrame) -> str:
    """A new folder with headed CSV, text written exactly, in a folder per load date."""
    path = tempfile.mkdtemp(prefix="deskpulse-csv-")
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    loads.write.partitionBy("dt").options(**exact).csv(f"{path}/landing")
    return f"{path}/landing"


def land_json(events: DataFrame) -> str:
    """A new folder with one file per load date, which holds a JSON array of its events."""
    path = tempfile.mkdtemp(prefix="deskpulse-json-")
    records = F.collect_list(F.struct(*schemas.BOOKING_EVENT.fieldNames()))
    arrays = events.groupBy("dt").agg(F.to_json(records, {"ignoreNullFields": "false"}).alias("value"))
    arrays.write.partitionBy("dt").option("maxRecordsPerFile", 1).text(f"{path}/landing")
    return f"{path}/landing"


def landed_csv_ingestion(spark: SparkSession, root: str) -> DataFrame:
    return ingest_booking_csv(spark, land_csv(read_table(spark, root, "booking_loads")), raise_on_failure=False)


def landed_event_ingestion(spark: SparkSession, root: str) -> DataFrame:
    return ingest_booking_events(spark, land_json(read_table(spark, root, "booking_events")), raise_on_failure=False)
