"""History jobs: retention, incremental silver merges and evolved loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

from deskpulse.operators import history
from deskpulse.operators.cleaning import BOOKING_TIME_COLUMNS, parse_booking_times
from deskpulse.session import prepare_session, run_dir
from deskpulse.sources import files, schemas
from deskpulse.sources.tables import conform, read_table

#: Files that the changes of one load are spread over at most.
FILES_PER_LOAD = 32


def bronze_retention_split(spark: SparkSession, root: str, as_of: str = "2026-06-30", days: int = 365) -> DataFrame:
    """Per dataset and load date: rows, and whether the load is still within retention."""
    prepare_session(spark)
    bookings = history.retention_split(read_table(spark, root, "booking_loads"), "bookings", as_of, days)
    events = history.retention_split(read_table(spark, root, "booking_events"), "booking_events", as_of, days)
    return bookings.unionByName(events)


def read_evolved(spark: SparkSession, path: str, schema=schemas.BOOKING_LOAD) -> DataFrame:
    """Loads whose columns grew over time, read as one table with the widest schema.

    Parquet footers are merged (``mergeSchema``), so early loads read the
    columns they lack as NULL; the result is then conformed to ``schema``.
    """
    return conform(spark.read.option("mergeSchema", True).parquet(path), schema)


def merge_bronze_into_silver(spark: SparkSession, loads: DataFrame, silver_root: str) -> None:
    """Add what the loads not merged yet change to the silver table in ``silver_root``.

    Only changed rows are written, one ``dt`` partition per load; ``read_silver`` lets the newest
    row of a booking win. The last merged ``dt`` is recorded after that, so a restart repeats at
    most the partitions of an unfinished merge, and merging a load again is skipped.
    """
    marker = f"{silver_root}/last_merged"
    if files.path_exists(spark, marker):
        last = spark.read.schema("dt date").parquet(marker).agg(F.max("dt")).first()[0]
        loads = loads.where(F.col("dt") > F.lit(last))
    newest = loads.agg(F.max("dt").alias("dt")).first()["dt"]
    if newest is not None:
        changes = history.load_changes(loads.where(F.col("dt") <= F.lit(newest)))
        files.write_partitions(changes.repartition("dt", F.pmod(F.xxhash64("booking_id"), F.lit(FILES_PER_LOAD))), f"{silver_root}/changes")
        spark.createDataFrame([(newest,)], "dt date").write.mode("append").parquet(marker)


def compact_silver(spark: SparkSession, silver_root: str) -> None:
    """Write the merged rows out once, so that readers need only the changes after them."""
    last = max(files.list_partition_values(spark, f"{silver_root}/changes"))
    if last not in _compacted(spark, silver_root):
        _newest_copies(spark, silver_root).write.mode("overwrite").parquet(f"{silver_root}/compacted/upto={last}")


def _compacted(spark: SparkSession, silver_root: str) -> list[str]:
    found = files.list_partition_values(spark, f"{silver_root}/compacted", "upto")
    return [d for d in found if files.path_exists(spark, f"{silver_root}/compacted/upto={d}/_SUCCESS")]


def _newest_copies(spark: SparkSession, silver_root: str) -> DataFrame:
    schema = StructType([*schemas.BOOKING_LOAD.fields, StructField("deleted", BooleanType())])
    if not files.path_exists(spark, f"{silver_root}/changes"):
        return spark.createDataFrame([], schemas.BOOKING_LOAD)
    changes = spark.read.schema(schema).parquet(f"{silver_root}/changes").select(*schema.fieldNames())
    compacted = _compacted(spark, silver_root)
    if compacted:
        rows = spark.read.schema(schemas.BOOKING_LOAD).parquet(f"{silver_root}/compacted/upto={compacted[-1]}")
        later = changes.where(F.col("dt") > F.lit(compacted[-1]).cast("date"))
        changes = later.union(rows.select(*schemas.BOOKING_LOAD.fieldNames(), F.lit(False)))
    return history.newest_rows(changes)


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """The silver bookings that the merged loads add up to."""
    return parse_booking_times(_newest_copies(spark, silver_root)).select(*schemas.SILVER_BOOKING.fieldNames())


def silver_bookings_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Silver maintained by merging bronze loads in order instead of rebuilding it."""
    prepare_session(spark)
    silver = run_dir(spark, "silver_merge")
    merge_bronze_into_silver(spark, read_table(spark, root, "booking_loads"), silver)
    return read_silver(spark, silver)


def extend_booking_history(spark: SparkSession, loads: DataFrame, root: str) -> None:
    """Bring the history of silver bookings in ``root`` up to the newest of ``loads``.

    Only loads after the last one taken are read, and of the history only the versions still open.
    Each extension is a folder ``upto=<load date>`` with the versions that ended in it apart from
    those that did not; it counts once it is finished.
    """
    done = finished_extensions(spark, root)
    if done:
        loads = loads.where(F.col("dt") > F.lit(done[-1]).cast("date"))
    newest = loads.agg(F.max("dt")).first()[0]
    if newest is None:
        return
    changes = history.load_changes(loads.where(F.col("dt") <= F.lit(newest)))
    changes = changes.withColumns({c: F.when(~F.col("deleted"), F.col(c)) for c in BOOKING_TIME_COLUMNS})
    copies = parse_booking_times(changes).select(*schemas.SILVER_BOOKING.fieldNames(), "deleted")
    if done:
        still = read_booking_history(spark, root).where("valid_to is null").withColumn("dt", F.col("valid_from"))
        copies = copies.union(still.select(*schemas.SILVER_BOOKING.fieldNames(), F.lit(False)))
    versions = history.booking_versions(copies).withColumn("ended", F.col("valid_to").isNotNull())
    versions.write.mode("overwrite").partitionBy("ended").parquet(f"{root}/upto={newest}")


def finished_extensions(spark: SparkSession, root: str) -> list[str]:
    """The load dates up to which the history was extended, in order."""
    found = files.list_partition_values(spark, root, "upto")
    return [d for d in found if files.path_exists(spark, f"{root}/upto={d}/_SUCCESS")]


def read_booking_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every silver booking, with the load dates between which it held."""
    fields = [f for f in schemas.SILVER_BOOKING.fields if f.name != "dt"]
    schema = StructType([*fields, StructField("valid_from", DateType()), StructField("valid_to", DateType())])
    done = finished_extensions(spark, root)
    if not done:
        return spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField("upto", StringType()), StructField("ended", BooleanType())])
    rows = spark.read.schema(stored).parquet(root)
    return rows.where(F.col("upto").isin(done) & (F.col("ended") | (F.col("upto") == done[-1]))).select(*schema.fieldNames())


def silver_bookings_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each silver booking, so that any past state can be read without a rebuild."""
    prepare_session(spark)
    stored = run_dir(spark, "booking_history")
    extend_booking_history(spark, read_table(spark, root, "booking_loads"), stored)
    return read_booking_history(spark, stored)
