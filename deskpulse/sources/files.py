"""Reading landed files and writing lake tables, exports and serving tables.

Writers never delete anything but the partitions or tables they replace:
bronze replaces only the load dates it writes (dynamic partition overwrite),
silver and gold replace their table whole, snapshots overwrite their folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from deskpulse.session import remove_run_dirs, run_dir


# --- landed inputs ----------------------------------------------------------------------------

#: Quotes inside text are doubled, so text with commas, quotes and line breaks is read back as it was;
#: an empty field is NULL, a quoted one without text is empty text.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_CSV_READ = _CSV | {"multiLine": True, "nullValue": "\0"}


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headed CSV read with a declared schema; the header must match the schema's names
    (a swapped column fails instead of loading silently into the wrong field)."""
    return spark.read.schema(schema).options(**_CSV_READ).option("enforceSchema", False).option("mode", "FAILFAST").csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A headed CSV with every column as text, exactly as written. The header must name ``columns``, in order."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.schema(schema).options(**_CSV_READ).option("enforceSchema", False).csv(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Landed API responses: files holding JSON arrays of records, read in parallel, one file
    per task. Each record becomes a row with the declared schema; unknown fields are ignored."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


# --- bronze -----------------------------------------------------------------------------------

def write_partitions(df: DataFrame, path: str, partition_col: str = "dt", fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions present in
    ``df`` and leaving every other partition untouched (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All partitions of a partitioned dataset; the partition column becomes a column.

    Filters on the partition column prune directories before any file is opened.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def list_partition_values(spark: SparkSession, path: str, partition_col: str = "dt") -> list[str]:
    """Partition values present under ``path`` (directory names only; no data is read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(partition_col + "="):
            out.append(name.split("=", 1)[1])
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """The numbers of the version folders ``v0001``, ``v0002``... in ``root``, and whether each was finished."""
    if not path_exists(spark, root):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(p))
    return [(int(n[1:]), path_exists(spark, f"{root}/{n}/_SUCCESS")) for n in names if n[:1] == "v" and n[1:].isdigit()]


# --- tables -----------------------------------------------------------------------------------

def replace_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Create the namespace if missing and replace the table whole.

    Uses ``writeTo(...).createOrReplace()`` on catalogs that support it (an
    atomic replace on table formats with transactions). The session catalog
    drops the old table before it runs the query, so there the new rows are
    written to a table beside it first: a query that fails leaves the old table as it was.
    """
    spark = df.sparkSession
    parts = name.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(parts[:-1])}")
    try:
        df.writeTo(name).using(fmt).createOrReplace()
        return
    except AnalysisException as e:
        if not str(e.getCondition() or "").startswith("UNSUPPORTED_FEATURE"):
            raise
    staged = f"{name}_staged_{uuid.uuid4().hex}"
    df.write.format(fmt).saveAsTable(staged)
    spark.table(staged).write.mode("overwrite").format(fmt).saveAsTable(name)
    spark.sql(f"DROP TABLE {staged}")


def write_snapshot(df: DataFrame, *paths: str) -> None:
    """Overwrite unpartitioned Parquet at each path.

    The rows are computed once, into a folder of their own, before anything is
    overwritten: a query that fails leaves the old snapshots as they were.
    """
    spark = df.sparkSession
    staged = run_dir(spark, "staged_snapshot")
    df.write.parquet(staged)
    for p in paths:
        spark.read.schema(df.schema).parquet(staged).write.mode("overwrite").parquet(p)
    remove_run_dirs(spark, staged)


def write_clustered(df: DataFrame, keys: Sequence[str], path: str, partitions: int | None = None) -> None:
    """Lay rows out by ``keys``: range-partitioned and sorted within files, so Parquet min/max
    statistics let readers skip files and row groups on those keys."""
    keys = list(keys)
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def write_bucketed(df: DataFrame, key: str, name: str, path: str, buckets: int) -> DataFrame:
    """Create table ``name`` at ``path`` in ``buckets`` files, each sorted, by the hash of ``key``.

    A lookup of one key reads one file, and tables with as many buckets are joined on the key without a shuffle.
    """
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


# --- exports ----------------------------------------------------------------------------------

def export_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, timestamps to the second (``yyyy-MM-dd HH:mm:ss``); text is written
    exactly (Spark's writer would otherwise trim leading and trailing spaces)."""
    df.write.mode("overwrite").options(**_CSV).option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path)


def export_jsonl(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """UTF-8 JSON lines of the chosen columns, NULLs written as JSON null."""
    out = df.select(*columns) if columns else df
    out.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_csv_without_blank_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headed CSV whose blank lines are skipped; timestamps are read at second precision."""
    has_ts = any(isinstance(f.dataType, TimestampType) for f in schema.fields)
    reader = spark.read.schema(schema).options(**_CSV_READ)
    if has_ts:
        reader = reader.option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
    lines = reader.csv(path)
    return lines.where(F.greatest(*[F.col(c).isNotNull() for c in lines.columns]))


def reload_serving_table(
    spark: SparkSession,
    csv_path: str,
    schema: StructType,
    target: str,
    jdbc_options: dict | None = None,
) -> DataFrame:
    """Truncate the serving table and load the headed CSV into it, skipping blank lines.

    With ``jdbc_options`` the target is a JDBC table (``truncate`` keeps its
    definition); otherwise it is a catalog table or, with a slash in its name, a
    folder, replaced whole.
    """
    rows = read_csv_without_blank_lines(spark, csv_path, schema)
    if jdbc_options is not None:
        (
            rows.write.format("jdbc").options(**jdbc_options).option("dbtable", target)
            .option("truncate", True).mode("overwrite").save()
        )
    elif "/" in target:
        write_snapshot(rows, target)
    else:
        replace_table(rows, target)
    return rows
