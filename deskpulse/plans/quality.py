"""Quality-gated ingestion, rule suites given as data, and the feature data contract."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import quality, stored_checks
from deskpulse.plans.bookings import client_feature_snapshot
from deskpulse.session import run_dir, prepare_session
from deskpulse.sources import files, schemas
from deskpulse.sources.tables import read_table


class QualityGateError(RuntimeError):
    """Raised after the report is written when a load fails one or more rules."""


def gate_and_land(
    loads: DataFrame,
    rules: list[quality.Rule],
    suite: str,
    bronze_path: str,
    report_path: str,
    skip_dates: set[str] | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Check every load date against ``rules``, land passing loads in bronze, report, then fail.

    1. One aggregate over the loads gives every rule's count per ``dt``
       (written out, one row per load and rule, since it is read several times).
    2. The report (suite, success, statistics, per-rule results, checked_at)
       is written per load date, before anything can fail.
    3. Rows of passing dates are written to bronze partitioned by ``dt``,
       replacing only those dates; failing dates leave bronze untouched.
    4. If any load failed, one error lists every failed date and rule.

    ``skip_dates`` are load dates already landed by an earlier run; they are
    neither re-checked nor rewritten. Returns the per-(dt, rule) checks.
    """
    if skip_dates:
        loads = loads.where(~F.col("dt").cast("string").isin(sorted(skip_dates)))
    # Written out once: the report, the landing and the result all read the same checks.
    checks_path = run_dir(loads.sparkSession, "load_checks")
    quality.load_checks(loads, rules).write.parquet(checks_path)
    checks = loads.sparkSession.read.parquet(checks_path)
    quality.quality_report(checks, suite).write.mode("append").partitionBy("dt").json(report_path)
    passing = checks.where("load_passed").select("dt").distinct()
    # One row per load date: a bounded, tiny broadcast side.
    landed = loads.join(F.broadcast(passing), "dt", "left_semi")
    files.write_partitions(landed.select(*loads.columns), bronze_path)
    # Only the failed (date, rule) pairs reach the driver, for the error message.
    failed = checks.where(~F.col("success")).select("dt", "rule", "unexpected_count").orderBy("dt", "rule").collect()
    result = checks.select(*schemas.QUALITY_RESULT.fieldNames())
    if failed and raise_on_failure:
        listing = "; ".join(f"{r['dt']}: {r['rule']} ({r['unexpected_count']} unexpected)" for r in failed)
        raise QualityGateError(f"{suite}: {len(failed)} failed rule(s): {listing}")
    return result


def ingest_booking_csv(
    spark: SparkSession, landing: str, lake: str | None = None, raise_on_failure: bool = True
) -> DataFrame:
    """Gate the booking loads landed as headed CSV in ``landing``, a folder ``dt=<load date>`` each.

    Loads that pass go to ``<lake>/bronze`` by date, the report of all to ``<lake>/reports``; then one
    error lists every failed rule, unless ``raise_on_failure`` is off. Returns per load date and rule:
    unexpected rows, success, load size, pass. Times stay text.
    """
    prepare_session(spark)
    loads = files.read_csv_typed(spark, landing, schemas.BOOKING).withColumn("dt", F.col("dt").cast("date"))
    return _ingest(loads, "bookings_raw", quality.BOOKING_RULES, lake, raise_on_failure)


def ingest_booking_events(
    spark: SparkSession, landing: str, lake: str | None = None, raise_on_failure: bool = True
) -> DataFrame:
    """As ``ingest_booking_csv``, for API responses landed as files that hold a JSON array of events each."""
    prepare_session(spark)
    events = files.read_json_records(spark, landing, schemas.BOOKING_EVENT_LOAD)
    return _ingest(events, "booking_events_raw", quality.BOOKING_EVENT_RULES, lake, raise_on_failure)


def _ingest(loads: DataFrame, suite: str, rules: list, lake: str | None, raise_on_failure: bool) -> DataFrame:
    lake = lake or run_dir(loads.sparkSession, f"{suite}_ingestion")
    return gate_and_land(loads, rules, suite, f"{lake}/bronze", f"{lake}/reports", raise_on_failure=raise_on_failure)


def bronze_backfill(spark: SparkSession, root: str, bronze_path: str | None = None) -> DataFrame:
    """Run gated ingestion over every load date into bronze and return bronze.

    Failing loads are recorded (with their failed rules) in the ledger and
    contribute nothing; they do not stop other loads. Dates already in bronze
    are skipped, so a rerun or a resume after a stop rewrites nothing.
    """
    prepare_session(spark)
    base = bronze_path or run_dir(spark, "bronze_backfill")
    bronze = f"{base}/bronze/bookings"
    ledger = f"{base}/ledger"
    # Finished dates: landed in bronze, or recorded as failed in the ledger.
    done = set(files.list_partition_values(spark, bronze, "dt")) | set(files.list_partition_values(spark, ledger, "dt"))
    checks = gate_and_land(
        read_table(spark, root, "booking_loads"), quality.BOOKING_RULES, "bookings_raw",
        bronze, f"{base}/reports", skip_dates=done, raise_on_failure=False,
    )
    files.write_partitions(checks.where(~F.col("load_passed")), ledger)
    if not files.path_exists(spark, bronze):
        return spark.createDataFrame([], schemas.BOOKING_LOAD)
    # With a declared schema bronze can be read when no load has passed yet.
    return files.read_partitioned(spark, bronze, schemas.BOOKING_LOAD)


def booking_event_history_checks(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The booking-event rules over all loads together, so that an event sent again in a later load counts as a repeat.

    With a ``store`` from an earlier run only later loads are checked and added to its results.
    """
    prepare_session(spark)
    store = store or run_dir(spark, "event_history_checks")
    stored_checks.extend_checks(read_table(spark, root, "booking_events"), quality.BOOKING_EVENT_RULES, store)
    return stored_checks.read_checks(spark, store)


def rule_suite_check(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the expectation rules table against its suites' tables, one pass per table."""
    prepare_session(spark)
    rules_df = read_table(spark, root, "expectation_rules")
    # The rules are configuration (a handful of rows), read to build the aggregates.
    rows = rules_df.orderBy("rule_id").collect()
    by_suite: dict[str, list] = {}
    for r in rows:
        by_suite.setdefault(r["suite"], []).append(r)
    tables = {
        "bookings_raw": lambda: read_table(spark, root, "booking_loads"),
        "booking_events_raw": lambda: read_table(spark, root, "booking_events"),
        "workplaces": lambda: read_table(spark, root, "workplaces"),
        "client_features": lambda: client_feature_snapshot(spark, root),
    }
    parts = []
    for suite, suite_rows in sorted(by_suite.items()):
        if suite not in tables:
            raise ValueError(f"no table is known for rule suite {suite!r}: {[r['rule_id'] for r in suite_rows]}")
        parts.append(quality.run_suite(tables[suite](), quality.rules_from_rows(suite_rows), suite))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_contract_check(
    spark: SparkSession, root: str, as_of: str = "2026-06-30 03:00:00", now: str | None = None
) -> DataFrame:
    """The client feature table checked against its contract; every metric is reported."""
    prepare_session(spark)
    if now is None:
        now = (_dt.datetime.fromisoformat(as_of) + _dt.timedelta(hours=1)).isoformat(sep=" ")
    return quality.contract_metrics(client_feature_snapshot(spark, root, as_of), now)


def feature_store_daily_quality(spark: SparkSession, root: str) -> DataFrame:
    """Contract quality metrics of the offline feature store for each day of snapshots."""
    prepare_session(spark)
    return quality.daily_store_quality(read_table(spark, root, "feature_snapshots"))


def feature_drift_by_segment(spark: SparkSession, root: str, threshold_pct: float = 20.0) -> DataFrame:
    """Monitor the offline store: day-over-day drift of mean client features per segment."""
    from deskpulse.operators.features import feature_drift

    prepare_session(spark)
    return feature_drift(read_table(spark, root, "feature_snapshots"), threshold_pct)
