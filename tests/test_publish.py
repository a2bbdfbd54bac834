"""Publishing jobs write what their readers expect and lose nothing on the way."""

from __future__ import annotations

import os
import tempfile

from deskpulse.operators import occupancy, revenue
from deskpulse.plans import bookings, events, publish
from deskpulse.streaming import occupancy as so
from deskpulse.plans import streams
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck


def _tmp(prefix):
    return tempfile.mkdtemp(prefix=f"deskpulse-{prefix}-")


def test_revenue_fact_layout_export_and_reload(spark):
    root = data_root("odd")
    base = _tmp("fact")
    served = publish.publish_revenue_fact(spark, root, f"{base}/fact", f"{base}/csv", "serving_booking_revenue")
    fact = bookings.booking_revenue_fact(spark, root)
    assert_same_rows(served.collect(), fact.collect())
    assert_same_rows(spark.read.parquet(f"{base}/fact").collect(), fact.collect())


def test_occupancy_exports(spark):
    root = data_root("odd")
    base = _tmp("occ")
    served = publish.export_occupancy(spark, root, base, "serving_space_occupancy")
    minutes = events.occupancy_by_minute_export(spark, root)
    assert_same_rows(served.collect(), minutes.collect())
    full = spark.read.json(f"{base}/workplace_events_jsonl")
    replay = spark.read.json(f"{base}/workplace_events_replay_jsonl")
    n = events.workplace_events_decoded(spark, root).count()
    assert full.count() == n and replay.count() == n
    assert "event_id" in full.columns and "event_id" not in replay.columns


def test_gold_and_offline_written_and_overwritten(spark):
    root = data_root("sf0.001")
    base = _tmp("gold")
    for _ in range(2):
        publish.write_client_features(spark, root, f"{base}/gold", f"{base}/offline")
    want = bookings.client_feature_snapshot(spark, root).collect()
    assert_same_rows(spark.read.parquet(f"{base}/gold").collect(), want)
    assert_same_rows(spark.read.parquet(f"{base}/offline").collect(), want)


def test_silver_table_replaced_from_bronze(spark):
    from deskpulse.plans import quality as quality_jobs

    root = data_root("sf0.001")
    base = _tmp("silver")
    quality_jobs.bronze_backfill(spark, root, base)
    bronze = f"{base}/bronze/bookings"
    first = publish.replace_silver_table(spark, bronze, "lake_silver.bookings").count()
    again = publish.replace_silver_table(spark, bronze, "lake_silver.bookings").count()
    assert first == again > 0


def test_quarantine_counts_dropped(spark):
    root = data_root("sf0.01")
    path = os.path.join(_tmp("quarantine"), "q")
    dropped = publish.quarantine_messages(spark, root, path)
    total = spark.read.parquet(f"{root}/event_messages.parquet").count()
    assert dropped + events.workplace_events_decoded(spark, root).count() == total
    assert set(r["reason"] for r in spark.read.parquet(path).select("reason").distinct().collect()) <= {
        "invalid_json", "missing_event_ts", "bad_event_ts"}


def test_publish_events_as_files(spark):
    root = data_root("sf0.001")
    path = os.path.join(_tmp("publish"), "msgs")
    publish.publish_events(spark, root, "json", {}, path)
    assert spark.read.json(path).count() == events.workplace_events_decoded(spark, root).count()


def test_metrics_over_time_and_utilization(spark):
    root = data_root("sf0.01")
    silver = bookings.bronze_to_silver_bookings(spark, root)
    weekly = revenue.metrics_over_time(silver, ["total_revenue", "booking_count"], "start_ts", "week",
                                       ("2026-05-01 00:00:00", "2026-05-31 23:59:59"))
    by_hand = duck(root)
    by_hand.register("silver", silver.toPandas())
    assert_same_rows(weekly.collect(), by_hand.execute(
        "SELECT date_trunc('week', start_ts)::TIMESTAMP, sum(round(total_price * 100)) / 100, count(client_id) FROM silver"
        " WHERE start_ts BETWEEN '2026-05-01' AND '2026-05-31 23:59:59' GROUP BY 1"
    ).fetchall())
    windows = events.occupancy_sliding_batch(spark, root)
    by_space = occupancy.utilization_metrics(windows, ["utilization_delta", "event_count"], ["space_id"])
    assert_same_rows(by_space.collect(), events.utilization_by_space(spark, root).collect())


def test_stream_reports_rejected_messages(spark):
    root = data_root("sf0.001")
    base = _tmp("observe")
    q = so.start_append(
        so.occupancy_windows(so.read_topic(spark, "parquet", {"pathGlobFilter": streams.TOPIC_GLOB}, root)),
        f"{base}/sink", f"{base}/ckpt",
    )
    q.awaitTermination()
    observed = [p["observedMetrics"].get("decode") for p in q.recentProgress if p.get("observedMetrics")]
    total = spark.read.parquet(f"{root}/event_messages.parquet").count()
    assert sum(m["messages"] for m in observed if m) == total
    rejected = total - events.workplace_events_decoded(spark, root).count()
    assert sum(m["rejected"] for m in observed if m) == rejected


def test_gold_table_replaced_whole(spark):
    root = data_root("odd")
    first = publish.replace_gold_table(spark, root, "lake_gold.client_features").collect()
    again = publish.replace_gold_table(spark, root, "lake_gold.client_features").collect()
    assert_same_rows(first, again)
    assert_same_rows(first, bookings.gold_active_client_features(spark, root).collect())


def test_clustered_layout_gives_disjoint_file_ranges(spark):
    import glob

    import pyarrow.parquet as pq

    from deskpulse.sources import files

    root = data_root("sf0.01")
    path = os.path.join(_tmp("layout"), "occ")
    files.write_clustered(events.occupancy_by_minute_export(spark, root), publish.OCCUPANCY_LAYOUT, path, partitions=4)
    ranges = []
    for f in sorted(glob.glob(f"{path}/*.parquet")):
        col = pq.read_table(f, columns=["window_start"]).column(0).to_pylist()
        if col:
            assert col == sorted(col)
            ranges.append((min(col), max(col)))
    ranges.sort()
    assert len(ranges) > 1 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
