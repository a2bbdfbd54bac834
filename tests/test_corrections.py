"""Occupancy with corrections against a plain pass over the events in order of arrival."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deskpulse.operators.decode import decoded_events
from deskpulse.plans import events, streams
from deskpulse.streaming import corrections
from tests.compare import assert_same_rows
from tests.conftest import data_root


def plain_corrections(topic):
    """Counts per window, space and zone, on time and late, by looking at one event after another."""
    found, peak = defaultdict(lambda: [0, 0, 0, 0]), None
    for e in decoded_events(topic, ("broker_ts",)).orderBy("broker_ts", "topic_partition", "msg_offset").collect():
        first = e["ts"].replace(second=0)
        for start in (first - timedelta(minutes=i) for i in range(5)):
            end = start + timedelta(minutes=5)
            late = peak is not None and peak - timedelta(seconds=10) >= end
            counts = found[start, end, e["space_id"], e["zone"]]
            counts[2 * late] += e["people_delta"]
            counts[2 * late + 1] += 1
        peak = max(peak or e["ts"], e["ts"])
    return [(*key, *counts) for key, counts in found.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrections_equal_a_plain_pass(spark, folder):
    topic = spark.read.parquet(f"{data_root(folder)}/event_messages.parquet")
    got = streams.occupancy_late_corrections(spark, data_root(folder)).collect()
    assert sum(r["late_event_count"] for r in got) > 0
    assert_same_rows(got, plain_corrections(topic))
    whole = [(*r[:4], r[4] + r[6], r[5] + r[7]) for r in got]
    assert_same_rows(whole, events.occupancy_sliding_batch(spark, data_root(folder)).collect())


def test_segments_restarts_and_a_lost_checkpoint_change_nothing(spark, tmp_path):
    topic = spark.read.parquet(f"{data_root('sf0.001')}/event_messages.parquet").limit(4000)
    ordered = topic.withColumn("segment", F.ntile(6).over(Window.orderBy("broker_ts", "topic_partition", "msg_offset")))
    root, sink = str(tmp_path), str(tmp_path / "sink")
    for segment in range(1, 7):
        part = ordered.where(F.col("segment") == segment).drop("segment").coalesce(1)
        part.write.mode("append").parquet(f"{root}/event_messages.parquet")
        # A stream that is started anew each time goes on where the last one stopped; once without its checkpoint.
        checkpoint = f"{root}/checkpoint{segment > 3}"
        stream = streams.so.read_topic(spark, "parquet", {}, f"{root}/event_messages.parquet")
        corrections.start_corrected(stream, sink, checkpoint).awaitTermination()
    corrections.end_input(spark, sink)
    expected = plain_corrections(topic)
    assert_same_rows(corrections.corrected_occupancy(spark, sink).collect(), expected)
    published = corrections.read_published(spark, sink).where("state = 'published'")
    assert published.count() == published.select(*corrections.KEYS).distinct().count()
    again = streams.occupancy_late_corrections(spark, root, sink, f"{root}/third_checkpoint")
    assert_same_rows(again.collect(), expected)


def test_many_messages_may_arrive_at_once(spark):
    """All events share one arrival time; their offsets give the order."""
    topic = spark.read.parquet(f"{data_root('sf0.001')}/event_messages.parquet").where("topic_partition = 0")
    at_once = topic.withColumn("broker_ts", F.lit("2026-06-30 00:00:00").cast("timestamp"))
    late = events.activity.late_events(decoded_events(at_once, ("broker_ts",)))
    peak, expected = None, []
    for e in decoded_events(at_once).orderBy("msg_offset").collect():
        if peak is not None and e["ts"] < peak - timedelta(seconds=10):
            expected.append((e["msg_offset"], int((peak - e["ts"]).total_seconds())))
        peak = max(peak or e["ts"], e["ts"])
    assert sorted((r["msg_offset"], r["lateness_seconds"]) for r in late.collect()) == expected and expected
