"""Session-level helpers: UTC time, working folders and size-checked broadcasts."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension with at most this many rows may be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def prepare_session(spark: SparkSession) -> None:
    """Settings every job depends on, applied when a job starts.

    * The session time zone is UTC: all days and hours in this library are UTC.
    * AQE is on, with skew-join splitting.
    * Joins are broadcast only from measured sizes: the planner's estimate-based
      broadcast is off (a file-size estimate is not a bound on the data), and
      AQE broadcasts a side whose shuffle output measured under
      ``spark.sql.adaptive.autoBroadcastJoinThreshold`` (10 MB unless set).
      Explicit broadcasts go through ``broadcast_if_small``.
    * Unions keep no partitioning, see ``shuffle_after_unions``.
    """
    shuffle_after_unions(spark)
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone") != "UTC":
        conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1":
        measured = conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) or "10MB"
        conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", measured)
        conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


def shuffle_after_unions(spark: SparkSession) -> None:
    """Let Spark shuffle a union before it groups it, whatever the partitioning of the united tables.

    Spark 4.1 takes a union of tables that are partitioned alike for one that is partitioned so too and groups
    it without a shuffle, but reads the tables' partitions one after another: keys in both tables come out twice.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When the session has none (a local
    session in tests or a notebook), a folder under the SQL warehouse is used
    and registered as the context's checkpoint folder, so jobs never depend on
    a machine-local temporary folder that other executors cannot see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:"):
            warehouse = warehouse[len("file:"):]
        path = os.path.join(warehouse, "_deskpulse_checkpoints")
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


#: The folders that this process made in the shared folder and did not remove yet.
_own_folders: list[str] = []


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    path = f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
    _own_folders.append(path)
    return path


def remove_run_dirs(spark: SparkSession, *paths: str) -> None:
    """Remove folders that came from ``run_dir`` in this process; any other path is an error."""
    for path in paths:
        _own_folders.remove(path)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def intermediate_tables_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that jobs inside the block keep in the shared folder when it ends.

    What the jobs return must be written by then::

        with intermediate_tables_removed(spark):
            client_feature_snapshot(spark, root).write.parquet(target)
    """
    before = set(_own_folders)
    try:
        yield
    finally:
        remove_run_dirs(spark, *[path for path in _own_folders if path not in before])


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back as a plain table.

    A join with it can split a hot key: adaptive execution splits only sides that
    come straight from a scan, not from an aggregate.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The proof is a bounded count (``limit(max_rows + 1)``), which stops as soon
    as the bound is exceeded. Larger inputs are returned unchanged and join by
    shuffle, where AQE may still broadcast them from measured sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
