"""Jobs checked by brute force, round trips, bounds and reruns on the test tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from deskpulse.operators import quality
from deskpulse.operators.cleaning import clean_bookings
from deskpulse.plans import bookings, daily, events, features, history
from deskpulse.plans import quality as quality_jobs
from deskpulse.plans import streams
from deskpulse.sources import files, schemas
from deskpulse.sources.tables import read_table
from deskpulse.streaming import occupancy as so
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck

ROOTS = ["sf0.01", "odd"]


def _decoded_pdf(spark, root):
    return events.workplace_events_decoded(spark, root).toPandas()


@pytest.mark.parametrize("folder", ROOTS)
def test_frequent_clients_bounds(spark, folder):
    root = data_root(folder)
    ev = _decoded_pdf(spark, root)
    n = len(ev)
    exact = ev["client_id"].value_counts(dropna=True)
    got = {r["client_id"]: r for r in events.frequent_event_clients(spark, root).collect()}
    for client, count in exact.items():
        if count >= 0.01 * n:
            assert client in got
    for client, r in got.items():
        assert exact[client] >= 0.009 * n
        assert abs(r["events_estimate"] - exact[client]) <= 0.001 * n
        assert math.isclose(r["share"], r["events_estimate"] / n)


@pytest.mark.parametrize("folder", ROOTS)
def test_distinct_clients_estimates_within_bound(spark, folder):
    root = data_root(folder)
    ev = _decoded_pdf(spark, root)
    ev = ev[ev["client_id"].notna()].copy()
    ev["day"] = ev["ts"].dt.date
    exact = ev.groupby(["space_id", "day"], dropna=False).agg(n=("client_id", "nunique"), events=("client_id", "size"))
    got = events.approx_distinct_clients_by_space_day(spark, root).toPandas()
    assert len(got) == len(exact)
    for r in got.itertuples():
        key = (r.space_id if r.space_id is not None else math.nan, r.day)
        row = exact.loc[key] if r.space_id is not None else exact[exact.index.get_level_values(0).isna()].loc[(slice(None), r.day), :].iloc[0]
        assert abs(r.clients_estimate - row["n"]) <= 0.06 * row["n"]
        assert r.events == row["events"]


@pytest.mark.parametrize("folder", ROOTS)
def test_quantiles_within_rank_bound(spark, folder):
    root = data_root(folder)
    fact = bookings.booking_revenue_fact(spark, root).toPandas()
    fact = fact[fact["total_price"].notna()]
    got = bookings.booking_value_quantiles_by_segment(spark, root).toPandas()
    for r in got.itertuples():
        vals = sorted(fact[fact["segment"].isna()]["total_price"] if r.segment is None
                      else fact[fact["segment"] == r.segment]["total_price"])
        n = len(vals)
        assert r.bookings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ROOTS)
def test_rule_suite_against_pandas(spark, folder):
    root = data_root(folder)
    got = {r["rule_id"]: (r["unexpected_count"], r["evaluated"]) for r in quality_jobs.rule_suite_check(spark, root).collect()}
    rules = read_table(spark, root, "expectation_rules").toPandas()
    tables = {
        "bookings_raw": read_table(spark, root, "booking_loads").toPandas(),
        "booking_events_raw": read_table(spark, root, "booking_events").toPandas(),
        "workplaces": read_table(spark, root, "workplaces").toPandas(),
        "client_features": bookings.client_feature_snapshot(spark, root).toPandas(),
    }
    for r in rules.itertuples():
        col = tables[r.suite][r.column_name]
        null = col.isna()
        keep = ~null if r.nulls == "ignore" else pd.Series(True, index=col.index)
        if r.expectation == "expect_unique":
            vals = col[keep]
            unexpected = len(vals) - vals.nunique(dropna=False)
        elif r.expectation == "expect_not_null":
            unexpected = int((null & keep).sum())
        elif r.expectation == "expect_between":
            ok = pd.Series(True, index=col.index)
            if not pd.isna(r.min_value):
                ok &= (col > r.min_value) if r.strict_min else (col >= r.min_value)
            if not pd.isna(r.max_value):
                ok &= col <= r.max_value
            unexpected = int((keep & (null | ~ok.fillna(False))).sum())
        else:
            ok = col.isin(list(r.value_set))
            unexpected = int((keep & (null | ~ok)).sum())
        assert got[r.rule_id] == (unexpected, int(keep.sum())), r.rule_id


@pytest.mark.parametrize("folder", ROOTS)
def test_occupancy_laws(spark, folder):
    root = data_root(folder)
    n = events.workplace_events_decoded(spark, root).count()
    assert events.occupancy_sliding_batch(spark, root).agg(F.sum("event_count")).first()[0] == 5 * n
    kept = events.workplace_events_decoded(spark, root).where("space_id IS NOT NULL AND zone IS NOT NULL").count()
    assert events.occupancy_by_minute_export(spark, root).agg(F.sum("event_count")).first()[0] == kept
    assert events.space_summary(spark, root).agg(F.sum("event_count")).first()[0] == kept
    assert events.locate_workplace_events(spark, root).count() == n


@pytest.mark.parametrize("folder", ROOTS)
def test_daily_backfill_matches_per_day_rebuild(spark, folder):
    """Spot days rebuilt the slow way: silver as of D, then trailing features as of D 03:00."""
    from deskpulse.operators import cleaning
    from deskpulse.operators import features as fe

    root = data_root(folder)
    loads = read_table(spark, root, "booking_loads")
    profiles = read_table(spark, root, "client_profiles")
    days = ["2026-05-01", "2026-05-31", "2026-06-15", "2026-06-30"]
    got = features.trailing_features_by_day(loads, profiles, days).drop("day").collect()
    want = []
    for d in days:
        silver = cleaning.bookings_as_of(loads, d)
        want += fe.trailing_client_features(silver, profiles, f"{d} 03:00:00").collect()
    assert_same_rows(got, want)


def test_daily_backfill_resumes_and_reruns(spark):
    root = data_root("sf0.001")
    store = os.path.join(tempfile.mkdtemp(prefix="deskpulse-store-"), "features")
    loads, profiles = read_table(spark, root, "booking_loads"), read_table(spark, root, "client_profiles")
    features.backfill_offline_store(spark, loads, profiles, store, "2026-06-01", "2026-06-03")
    first = sorted(map(tuple, spark.read.parquet(store).collect()), key=str)
    features.backfill_offline_store(spark, loads, profiles, store, "2026-06-01", "2026-06-05")
    assert files.list_partition_values(spark, store, "day") == [f"2026-06-0{i}" for i in range(1, 6)]
    features.backfill_offline_store(spark, loads, profiles, store, "2026-06-01", "2026-06-05", rerun_days=["2026-06-02"])
    again = sorted(map(tuple, spark.read.parquet(store).where("day <= '2026-06-03'").collect()), key=str)
    assert first == again


@pytest.mark.parametrize("folder", ROOTS)
def test_incremental_merge_writes_only_changes(spark, folder, tmp_path):
    silver = str(tmp_path)
    loads = read_table(spark, data_root(folder), "booking_loads")
    for last in ("2026-03-10", "2026-03-11", "2026-03-20"):
        merged = loads.where(f"dt <= DATE '{last}'")
        before = set(tmp_path.rglob("*.parquet"))
        history.merge_bronze_into_silver(spark, merged, silver)
        written = {p.parent.name for p in set(tmp_path.rglob("*.parquet")) - before} - {"last_merged"}
        assert before <= set(tmp_path.rglob("*.parquet"))
        assert len(written) == {"2026-03-10": 9, "2026-03-11": 1, "2026-03-20": 9}[last]
        expected = clean_bookings(merged).collect()
        assert_same_rows(history.read_silver(spark, silver).collect(), expected)
        if last == "2026-03-11":
            history.compact_silver(spark, silver)
            assert_same_rows(history.read_silver(spark, silver).collect(), expected)
    # Merging finished loads again writes nothing.
    before = set(tmp_path.rglob("*.parquet"))
    history.merge_bronze_into_silver(spark, merged, silver)
    assert set(tmp_path.rglob("*.parquet")) == before


def test_gate_writes_passing_loads_report_then_fails(spark):
    root = data_root("odd")
    base = tempfile.mkdtemp(prefix="deskpulse-gate-")
    loads = read_table(spark, root, "booking_loads")
    checks = quality.load_checks(loads, quality.BOOKING_RULES).select("dt", "load_passed").distinct().toPandas()
    assert checks["load_passed"].any() and (~checks["load_passed"]).any()
    with pytest.raises(quality_jobs.QualityGateError, match="failed rule"):
        quality_jobs.gate_and_land(loads, quality.BOOKING_RULES, "bookings_raw", f"{base}/bronze", f"{base}/report")
    landed = set(files.list_partition_values(spark, f"{base}/bronze", "dt"))
    assert landed == {str(d) for d in checks[checks["load_passed"]]["dt"]}
    report = spark.read.json(f"{base}/report")
    assert report.count() == len(checks)
    assert {"suite", "success", "statistics", "results", "checked_at"} <= set(report.columns)


def test_backfill_rerun_changes_nothing(spark):
    root = data_root("odd")
    base = tempfile.mkdtemp(prefix="deskpulse-backfill-")
    first = sorted(map(str, quality_jobs.bronze_backfill(spark, root, base).collect()))
    second = sorted(map(str, quality_jobs.bronze_backfill(spark, root, base).collect()))
    assert first == second and first


def test_backfill_without_a_passing_load_is_empty(spark, tmp_path):
    rows = [("B1", dt.date(2026, 5, day), -1.0) for day in (1, 2)]
    loads = spark.createDataFrame(rows, "booking_id string, dt date, total_price double")
    loads.write.parquet(f"{tmp_path}/booking_loads.parquet")
    for _ in range(2):
        bronze = quality_jobs.bronze_backfill(spark, str(tmp_path), f"{tmp_path}/lake")
        assert bronze.columns == schemas.BOOKING_LOAD.fieldNames() and bronze.isEmpty()
    assert files.list_partition_values(spark, f"{tmp_path}/lake/ledger") == ["2026-05-01", "2026-05-02"]


def test_event_json_records_round_trip(spark):
    base = tempfile.mkdtemp(prefix="deskpulse-json-")
    # Landed API responses: made-up booking events, one JSON array per file.
    recs = [{"event_id": "E1", "booking_id": "B1", "client_id": "C1", "space_id": "S1", "event_type": "booking_confirmed",
             "event_ts": "2026-06-01T10:00:00Z", "amount": 100.5, "unknown": True},
            {"event_id": "E2", "booking_id": None, "client_id": "C2", "space_id": None, "event_type": "booking_cancelled",
             "event_ts": "2026-06-01T11:00:00Z", "amount": None}]
    with open(os.path.join(base, "part-0.json"), "w") as fh:
        json.dump(recs, fh)
    got = files.read_json_records(spark, base, schemas.BOOKING_EVENT).orderBy("event_id").collect()
    assert [r["event_id"] for r in got] == ["E1", "E2"] and got[0]["amount"] == 100.5 and got[1]["booking_id"] is None


def test_exports_and_serving_reload_round_trip(spark):
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="deskpulse-export-")
    minutes = events.occupancy_by_minute_export(spark, root)
    files.export_csv(minutes, f"{base}/csv")
    reloaded = files.reload_serving_table(spark, f"{base}/csv", schemas.OCCUPANCY, "serving_space_occupancy_5m")
    assert_same_rows(reloaded.collect(), minutes.collect())
    assert spark.table("serving_space_occupancy_5m").count() == minutes.count()
    decoded = events.workplace_events_decoded(spark, root)
    files.export_jsonl(decoded, f"{base}/full")
    files.export_jsonl(decoded, f"{base}/replay", [c for c in decoded.columns if c != "event_id"])
    assert "event_id" not in spark.read.json(f"{base}/replay").columns
    assert spark.read.json(f"{base}/full").count() == decoded.count()


def test_stream_restart_adds_nothing(spark):
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="deskpulse-stream-")
    sink, ckpt = f"{base}/sink", f"{base}/ckpt"

    def start(stream, ckpt):
        return so.start_append(stream, sink, ckpt)

    so.run_replay(spark, so.occupancy_windows, root, streams.TOPIC_GLOB, f"{base}/control", ckpt, start)
    first = sorted(map(tuple, so.read_sink(spark, sink).collect()), key=str)
    q = start(so.occupancy_windows(so.read_topic(spark, "parquet", {"pathGlobFilter": streams.TOPIC_GLOB}, root)
                                   .unionByName(so.read_topic(spark, "parquet", {}, f"{base}/control"))), ckpt)
    q.awaitTermination()
    assert sorted(map(tuple, so.read_sink(spark, sink).collect()), key=str) == first
    batch = sorted(map(tuple, events.occupancy_sliding_batch(spark, root).collect()), key=str)
    assert first == batch


def test_streaming_dedup_drops_retries(spark):
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="deskpulse-dedup-")
    stream = so.deduplicate_stream(so.read_topic(spark, "parquet", {"pathGlobFilter": streams.TOPIC_GLOB}, root))
    q = (stream.select("payload").writeStream.format("parquet").option("checkpointLocation", f"{base}/ckpt")
         .trigger(availableNow=True).start(f"{base}/out"))
    q.awaitTermination()
    got = spark.read.parquet(f"{base}/out").count()
    assert got == events.deduplicated_workplace_events(spark, root).count()


def test_engagement_and_forecast(spark):
    root = data_root("sf0.01")
    scores = daily.client_engagement_score_daily(spark, root)
    assert scores.where("engagement_score < 0").count() == 0
    assert scores.select("client_id", "day").distinct().count() == scores.count()
    # Held-out check: the seasonal forecast for the last week beats a flat per-zone mean.
    fc = daily.occupancy_forecast(spark, root, "2026-06-01", "2026-06-22").toPandas()
    from deskpulse.operators.forecast import hourly_checkins
    from deskpulse.operators.decode import decoded_events

    actual = hourly_checkins(decoded_events(read_table(spark, root, "event_messages"))).toPandas()
    test = actual[(actual["hour"] >= "2026-06-22") & (actual["hour"] < "2026-06-29")]
    train = actual[(actual["hour"] >= "2026-06-01") & (actual["hour"] < "2026-06-22")]
    flat = train.groupby(["space_id", "zone"])["check_ins"].sum() / (21 * 24)
    merged = fc.merge(test, on=["space_id", "zone", "hour"], how="left").fillna({"check_ins": 0})
    merged["flat"] = [flat.get((s, z), 0.0) for s, z in zip(merged["space_id"], merged["zone"])]
    mae_model = (merged["expected_check_ins"] - merged["check_ins"]).abs().mean()
    mae_flat = (merged["flat"] - merged["check_ins"]).abs().mean()
    assert mae_model < mae_flat


def test_daily_refresh_runs_every_step(spark):
    root = data_root("sf0.001")
    lake = tempfile.mkdtemp(prefix="deskpulse-lake-")
    steps = daily.run_daily_refresh(spark, root, lake).collect()
    assert [s["step"] for s in steps] == ["ingest_bookings_raw", "ingest_booking_events_raw", "bronze_to_silver",
                                          "client_features", "contract_check", "materialize"]
    assert steps[3]["rows"] == read_table(spark, root, "client_profiles").select("client_id").distinct().count()


def test_lineage_counts_rows(spark):
    root = data_root("sf0.001")
    lake = tempfile.mkdtemp(prefix="deskpulse-lineage-")
    first, second = (daily.run_lineage(spark, root, lake).collect() for _ in range(2))
    edges = {(r["source"], r["target"]): r["rows"] for r in second}
    assert len(edges) == len(first) == len(second) == 11
    assert spark.read.parquet(f"{lake}/lineage").count() == 22
    for table, target in (("booking_loads", "bronze/bookings"), ("event_messages", "silver/workplace_events")):
        assert edges[table, target] == read_table(spark, root, table).count()
    for stored in ("bronze/bookings", "silver/bookings", "silver/workplace_events"):
        rows = spark.read.parquet(f"{lake}/{stored}").count()
        assert {n for (source, _), n in edges.items() if source == stored} == {rows}


def test_retention_with_short_period(spark):
    root = data_root("sf0.01")
    rows = history.bronze_retention_split(spark, root, days=60).collect()
    assert all(r["live"] == (r["dt"] > dt.date(2026, 5, 1)) for r in rows)
    assert collections.Counter(r["dataset"] for r in rows).keys() == {"bookings", "booking_events"}


def test_feature_contract_reports_every_metric(spark):
    root = data_root("odd")
    got = {r["metric"]: r for r in quality_jobs.feature_contract_check(spark, root).collect()}
    assert set(got) == {"schema_mismatch", "duplicate_client_id", "null_required_fields",
                        "negative_avg_booking_value", "freshness_lag_hours"}
    assert got["freshness_lag_hours"]["value"] == 1.0 and got["freshness_lag_hours"]["passed"]
    bad = spark.createDataFrame([("C1", None, "X", -1.0, 1, 0.0, 1.0, dt.datetime(2026, 6, 1))] * 2, schemas.CLIENT_FEATURES)
    m = {r["metric"]: r["value"] for r in quality.contract_metrics(bad.drop("city"), "2026-06-01 06:00:00").collect()}
    assert m["schema_mismatch"] == 1.0 and m["negative_avg_booking_value"] == 2.0


def test_reference_views_exist():
    assert duck(data_root("sf0.001")).execute("SELECT count(*) FROM booking_loads").fetchall()[0][0] > 0


def test_upsert_sink_is_unchanged_by_replayed_batches(spark):
    base = tempfile.mkdtemp(prefix="deskpulse-upsert-")
    write = so._batch_folder_writer(base)
    t0 = dt.datetime(2026, 6, 1, 10, 0)
    t1 = dt.datetime(2026, 6, 1, 10, 5)
    first = spark.createDataFrame([(t0, t1, "S1", "Z1", 1, 1), (t0, t1, None, "Z1", 0, 1)], schemas.OCCUPANCY)
    second = spark.createDataFrame([(t0, t1, "S1", "Z1", 2, 3)], schemas.OCCUPANCY)
    write(first, 0)
    write(second, 1)
    after = sorted(map(tuple, so.read_sink(spark, base).collect()), key=str)
    write(first, 0)
    write(second, 1)
    assert sorted(map(tuple, so.read_sink(spark, base).collect()), key=str) == after
    assert sorted((r[2], r[4], r[5]) for r in after if r[2]) == [("S1", 2, 3)] and len(after) == 2


def test_streaming_headcount_equals_batch(spark):
    from deskpulse.streaming.headcount import running_headcount_stream

    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="deskpulse-headcount-")

    def start(stream, ckpt):
        return so.start_append(stream, f"{base}/sink", ckpt)

    so.run_replay(spark, running_headcount_stream, root, streams.TOPIC_GLOB, f"{base}/control", f"{base}/ckpt", start)
    got = spark.read.parquet(f"{base}/sink").select("space_id", "zone", "minute", "headcount").collect()
    assert_same_rows(got, events.running_zone_headcount(spark, root).collect())


def test_daily_backfill_job_matches_rebuild_on_every_day(spark):
    """The registered backfill (61 days) equals silver-as-of-day plus trailing features, day by day."""
    from functools import reduce

    from deskpulse.operators import cleaning
    from deskpulse.operators import features as fe

    root = data_root("sf0.001")
    loads = read_table(spark, root, "booking_loads")
    profiles = read_table(spark, root, "client_profiles")
    got = features.daily_feature_backfill(spark, root).collect()
    days = [dt.date(2026, 5, 1) + dt.timedelta(days=i) for i in range(61)]
    per_day = [fe.trailing_client_features(cleaning.bookings_as_of(loads, d.isoformat()), profiles, f"{d} 03:00:00")
               for d in days]
    want = reduce(lambda a, b: a.unionByName(b), per_day).collect()
    assert_same_rows(got, want)


def test_engagement_scores_against_pandas(spark):
    root = data_root("odd")
    activity = events.client_daily_activity(spark, root).toPandas()
    registered = set(r["client_id"] for r in read_table(spark, root, "client_profiles").select("client_id").collect())
    activity = activity[activity["client_id"].isin(registered)].copy()
    activity["units"] = (activity["check_ins"] * 100_000 + activity["bookings_created"] * 300_000
                         + (activity["booking_value"] * 100).round().astype("int64"))
    want = {}
    for client, rows in activity.groupby("client_id"):
        for r in rows.itertuples():
            window = rows[(rows["day"] <= r.day) & (rows["day"] > r.day - dt.timedelta(days=7))]
            want[(client, r.day)] = (r.units / 100_000, int(window["units"].sum()) / 100_000)
    got = {(r["client_id"], r["day"]): (r["engagement_score"], r["score_7d"])
           for r in daily.client_engagement_score_daily(spark, root).collect()}
    assert set(got) == set(want)
    for key, (score, week) in want.items():
        assert got[key] == (score, week)
