"""Readers for the raw tables of a data root: one Parquet dataset per table name.

``read_table(spark, root, "booking_loads")`` reads ``<root>/booking_loads.parquet``
(a file or a folder of files) and projects it onto the declared schema, so
downstream code sees the same columns and types whatever the writer produced.
The projection is a plain ``select`` of casts, which Catalyst folds into the
scan: only columns a query uses are read, and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.sources import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "booking_loads": schemas.BOOKING_LOAD,
    "booking_events": schemas.BOOKING_EVENT_LOAD,
    "client_profiles": schemas.CLIENT_PROFILE,
    "workplaces": schemas.WORKPLACE,
    "event_messages": schemas.EVENT_MESSAGE,
    "gate_messages": schemas.EVENT_MESSAGE,
    "feature_snapshots": schemas.CLIENT_FEATURES,
    "feature_lookups": schemas.FEATURE_LOOKUP,
    "expectation_rules": schemas.EXPECTATION_RULE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` under ``root`` with its declared schema."""
    return conform(spark.read.parquet(table_path(root, name)), TABLE_SCHEMAS[name])
