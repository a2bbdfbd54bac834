"""Publishing jobs: the writes that put results where their readers expect them.

Each job computes its result with the plans and writes it: tables replaced
whole, Parquet laid out for data skipping, headed CSV exports for the serving
store and its reload, JSON-lines exports for replays, and the quarantine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.money import to_cents
from deskpulse.operators import decode
from deskpulse.operators.activity import replay_messages
from deskpulse.operators.cleaning import clean_bookings
from deskpulse.operators.occupancy import occupancy_by_minute
from deskpulse.operators.profiles import conform_clients
from deskpulse.operators.revenue import booking_revenue_fact
from deskpulse.plans import bookings, events
from deskpulse.session import prepare_session, run_dir, written
from deskpulse.sources import files, schemas
from deskpulse.sources.tables import read_table

REVENUE_LAYOUT = ["segment", "city", "client_id", "event_date"]
OCCUPANCY_LAYOUT = ["window_start", "space_id", "zone"]


def replace_silver_table(spark: SparkSession, bronze_path: str, table: str = "silver.bookings") -> DataFrame:
    """Build silver from every bronze load date (``dt`` discovered from the folders) and
    replace the silver table whole; the namespace is created if missing."""
    prepare_session(spark)
    silver = clean_bookings(files.read_partitioned(spark, bronze_path, schemas.BOOKING_LOAD))
    files.replace_table(silver, table)
    return spark.table(table)


def replace_gold_table(spark: SparkSession, root: str, table: str = "gold.client_features") -> DataFrame:
    """Replace the gold client features table (every client id with clean bookings) whole."""
    files.replace_table(bookings.gold_active_client_features(spark, root), table)
    return spark.table(table)


def write_client_features(spark: SparkSession, root: str, gold_path: str, offline_path: str,
                          as_of: str = "2026-06-30 03:00:00") -> DataFrame:
    """Write the client feature snapshot to gold and to the offline store (both overwritten)."""
    snapshot = bookings.client_feature_snapshot(spark, root, as_of)
    files.write_snapshot(snapshot, gold_path, offline_path)
    return spark.read.parquet(gold_path)


def publish_revenue_fact(spark: SparkSession, root: str, fact_path: str, csv_path: str,
                         serving_table: str, jdbc_options: dict | None = None) -> DataFrame:
    """Write the revenue fact laid out by segment, city, client and date; export it as headed
    CSV with second-precision times; truncate the serving table and reload it from the CSV."""
    fact = bookings.booking_revenue_fact(spark, root)
    files.write_clustered(fact, REVENUE_LAYOUT, fact_path)
    files.export_csv(spark.read.parquet(fact_path), csv_path)
    return files.reload_serving_table(spark, csv_path, schemas.REVENUE_FACT, serving_table, jdbc_options)


def export_occupancy(spark: SparkSession, root: str, out: str, serving_table: str,
                     jdbc_options: dict | None = None) -> DataFrame:
    """Minute occupancy as Parquet and headed CSV, the decoded events as JSON lines in full
    and without ``event_id`` (for replays), and the serving table reloaded from the CSV."""
    minutes = events.occupancy_by_minute_export(spark, root)
    files.write_clustered(minutes, OCCUPANCY_LAYOUT, f"{out}/space_occupancy_5m")
    written = spark.read.parquet(f"{out}/space_occupancy_5m")
    files.export_csv(written.orderBy(*OCCUPANCY_LAYOUT), f"{out}/space_occupancy_5m_csv")
    decoded = events.workplace_events_decoded(spark, root)
    event_cols = ["event_id", "client_id", "event_type", "space_id", "workplace_id", "zone", "event_ts"]
    files.export_jsonl(decoded, f"{out}/workplace_events_jsonl", event_cols)
    files.export_jsonl(decoded, f"{out}/workplace_events_replay_jsonl", [c for c in event_cols if c != "event_id"])
    return files.reload_serving_table(spark, f"{out}/space_occupancy_5m_csv", schemas.OCCUPANCY, serving_table, jdbc_options)


def quarantine_messages(spark: SparkSession, root: str, path: str) -> int:
    """Write undecodable messages (partition, offset, arrival, reason, payload) to the
    quarantine and return how many were dropped."""
    prepare_session(spark)
    messages = read_table(spark, root, "event_messages")
    rejected = decode.decode_messages(messages).where(F.col("reject_reason").isNotNull()).select(
        "topic_partition", "msg_offset", "broker_ts", F.col("reject_reason").alias("reason"), "payload"
    )
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def publish_events(spark: SparkSession, root: str, fmt: str, options: dict, path: str | None = None) -> None:
    """Republish decoded events as keyed JSON messages: to Kafka (``fmt="kafka"`` with its
    options, e.g. ``kafka.bootstrap.servers`` and ``topic``) or as JSON text files."""
    msgs = replay_messages(events.workplace_events_decoded(spark, root))
    if fmt == "kafka":
        msgs.write.format("kafka").options(**options).save()
    else:
        msgs.write.mode("overwrite").options(**options).json(path)


def load_client_dimension(spark: SparkSession, csv_path: str, path: str) -> DataFrame:
    """Load the client dimension from its headed CSV export into ``path``, in place of the last one."""
    prepare_session(spark)
    exported = files.read_csv_strings(spark, csv_path, schemas.CLIENT_PROFILE.fieldNames())
    clients = conform_clients(exported)
    files.write_snapshot(clients, path)
    return spark.read.schema(clients.schema).parquet(path)


# --- the nightly run --------------------------------------------------------------------------

EVENT_COLUMNS = ["event_id", "client_id", "event_type", "space_id", "workplace_id", "zone", "event_ts"]


def _control(df: DataFrame, column: str | None) -> tuple[int, float | None]:
    """Rows and the exact sum of a column of money or counts, 0.0 without rows."""
    if column is None:
        return df.count(), None
    rows, cents = df.agg(F.count(F.lit(1)), F.sum(to_cents(F.col(column).cast("double")))).first()
    return rows, (cents or 0) / 100


def nightly_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and store all published outputs, reload the serving tables from their CSV exports, and report what is stored.

    Each result is built once and written aside, so a query that fails leaves the outputs of the last run.
    The run fails if an output that was stored differs from what was built. Each output adds a fact to the
    lineage log: its source, its target and the rows stored.
    """
    prepare_session(spark)
    out = out or run_dir(spark, "nightly_publish")
    silver = written(bookings.bronze_to_silver_bookings(spark, root), "nightly_silver")
    features = written(bookings.client_feature_snapshot(spark, root), "nightly_features")
    fact = written(booking_revenue_fact(silver, read_table(spark, root, "client_profiles")), "nightly_fact")
    decoded = written(events.workplace_events_decoded(spark, root), "nightly_events")
    minutes = written(occupancy_by_minute(decoded), "nightly_occupancy")

    files.write_snapshot(silver, f"{out}/silver_bookings")
    files.write_snapshot(features, f"{out}/client_features", f"{out}/offline_client_features")
    for table, rows, layout in (("booking_revenue", fact, REVENUE_LAYOUT), ("space_occupancy_5m", minutes, OCCUPANCY_LAYOUT)):
        files.write_clustered(rows, layout, f"{out}/{table}")
        files.export_csv(spark.read.schema(rows.schema).parquet(f"{out}/{table}"), f"{out}/{table}_csv")
        files.reload_serving_table(spark, f"{out}/{table}_csv", rows.schema, f"{out}/serving/{table}")
    files.export_jsonl(decoded, f"{out}/workplace_events", EVENT_COLUMNS)
    files.export_jsonl(decoded, f"{out}/workplace_events_replay", EVENT_COLUMNS[1:])

    outputs = [  # name, what was built, its source, where it is stored, and what is summed
        ("silver_bookings", silver, "booking_loads", "silver_bookings", "total_price"),
        ("client_features", features, "silver_bookings", "client_features", "total_revenue_30d"),
        ("offline_client_features", features, "silver_bookings", "offline_client_features", "total_revenue_30d"),
        ("booking_revenue", fact, "silver_bookings", "serving/booking_revenue", "total_price"),
        ("space_occupancy_5m", minutes, "workplace_events", "serving/space_occupancy_5m", "event_count"),
        ("workplace_events", decoded, "event_messages", "workplace_events", None),
        ("workplace_events_replay", decoded, "event_messages", "workplace_events_replay", None),
    ]
    report, facts, run_id = [], [], uuid.uuid4().hex
    for name, built, source, place, summed in outputs:
        reader = spark.read.schema(", ".join(f"{c} string" for c in EVENT_COLUMNS)).json if summed is None else spark.read.schema(built.schema).parquet
        stored = _control(reader(f"{out}/{place}"), summed)
        if stored != _control(built, summed):
            raise ValueError(f"{name} was not stored as it was built: {stored} instead of {_control(built, summed)}")
        report.append((name, *stored))
        facts.append((run_id, "nightly_publish", source, f"{out}/{place}", stored[0]))
    lineage = spark.createDataFrame(facts, "run_id string, job string, source string, target string, rows long")
    lineage.withColumn("captured_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{out}/lineage")
    return spark.createDataFrame(report, "dataset string, rows long, control_total double")
