"""Decoding, window boundaries, visits, lateness and the as-of join on small hand-made events."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from deskpulse.operators import activity, decode, features, occupancy
from deskpulse.sources import schemas


def _msg(offset, payload, broker="2026-06-01 09:00:00"):
    return (0, offset, None, payload if isinstance(payload, str) or payload is None else json.dumps(payload),
            dt.datetime.fromisoformat(broker))


def _event(event_type, ts, zone="Z1", client="C1", workplace="W1", space="S1"):
    return {"event_id": None, "client_id": client, "event_type": event_type, "space_id": space,
            "workplace_id": workplace, "zone": zone, "event_ts": ts}


def _messages(spark, payloads):
    return spark.createDataFrame([_msg(i, p) for i, p in enumerate(payloads)], schemas.EVENT_MESSAGE)


def test_decoder_quarantines_with_reasons(spark):
    # Made-up payloads covering each rejection reason and the accepted time forms.
    payloads = [
        '{"event_type": "check_in", "zone": "Caf\\u00e9", "event_ts": "2026-06-01T10:00:00.9Z", "extra": 1}',
        '{"event_type": "check_in", "zone": "Café", "event_ts": "2026-06-01 13:00:00+03:00"}',
        '{"event_type": "check_in", "event_ts": "2026-06-01T10:00:00"}',
        '{"event_type": "check_in", "event_ts": "2026-06-31T25:61:00Z"}',
        '{"event_type": "check_in", "event_ts": ""}',
        '{"event_type": "check_in", "event_ts": null}',
        '{"event_type": "check_in"}',
        '{"event_type": "check_in", "event_ts": "2026-06-01T10:00',
        '[{"event_ts": "2026-06-01T10:00:00Z"}]',
        None,
        '{"event_type": "check_in", "event_ts": "2026-06-01"}',
        '{"event_type": "check_in", "event_ts": "2026-06-01T10:00:00Z", "metadata": "not an object"}',
        '{"event_type": "check_in", "event_ts": "2026-06-01T10:00:00Z", "metadata": {"device_id": "D1", "trace": "x"}}',
    ]
    rows = decode.decode_messages(_messages(spark, payloads)).orderBy("msg_offset").collect()
    reasons = [r["reject_reason"] for r in rows]
    assert reasons == [None, None, None, "bad_event_ts", "bad_event_ts", "missing_event_ts", "missing_event_ts",
                       "invalid_json", "invalid_json", "invalid_json", "bad_event_ts", None, None]
    assert rows[0]["zone"] == rows[1]["zone"] == "Café"
    assert rows[0]["ts"] == dt.datetime(2026, 6, 1, 10, 0, 0)
    assert rows[1]["ts"] == dt.datetime(2026, 6, 1, 10, 0, 0)
    assert rows[2]["ts"] == dt.datetime(2026, 6, 1, 10, 0, 0)
    assert rows[11]["device_id"] is None and rows[12]["device_id"] == "D1"


def _boundary_events(spark):
    times = [("check_in", "09:00:00"), ("check_in", "09:00:59"), ("check_out", "09:01:00"),
             ("booking_created", "09:04:59"), ("check_out", "09:05:00")]
    msgs = _messages(spark, [_event(t, f"2026-05-21T{s}Z") for t, s in times])
    return decode.decoded_events(msgs)


def test_sliding_window_boundaries(spark):
    got = {r["window_start"].strftime("%H:%M"): (r["people_delta"], r["event_count"])
           for r in occupancy.occupancy_sliding(_boundary_events(spark)).collect()}
    assert got == {"08:56": (2, 2), "08:57": (1, 3), "08:58": (1, 3), "08:59": (1, 3), "09:00": (1, 4),
                   "09:01": (-2, 3), "09:02": (-1, 2), "09:03": (-1, 2), "09:04": (-1, 2), "09:05": (-1, 1)}


def test_minute_buckets_are_labelled_as_five_minutes(spark):
    rows = occupancy.occupancy_by_minute(_boundary_events(spark)).collect()
    got = {r["window_start"].strftime("%H:%M"): (r["people_delta"], r["event_count"]) for r in rows}
    assert got == {"09:00": (2, 2), "09:01": (-1, 1), "09:04": (0, 1), "09:05": (-1, 1)}
    assert all((r["window_end"] - r["window_start"]).seconds == 300 for r in rows)


def test_sliding_counts_each_event_five_times(spark):
    windows = occupancy.occupancy_sliding(_boundary_events(spark))
    assert windows.agg({"event_count": "sum"}).first()[0] == 25


def test_headcount_restarts_at_midnight(spark):
    msgs = _messages(spark, [_event("check_in", "2026-05-21T23:58:00Z"), _event("check_in", "2026-05-21T23:59:30Z"),
                             _event("check_out", "2026-05-22T00:00:10Z"), _event("check_in", "2026-05-22T00:02:00Z")])
    got = [(r["minute"].strftime("%d %H:%M"), r["headcount"]) for r in
           occupancy.running_headcount(decode.decoded_events(msgs)).orderBy("minute").collect()]
    assert got == [("21 23:58", 1), ("21 23:59", 2), ("22 00:00", -1), ("22 00:02", 0)]


def test_visits_pair_check_ins_across_midnight(spark):
    evs = [_event("check_in", "2026-05-21T09:00:00Z"), _event("check_in", "2026-05-21T10:00:00Z"),
           _event("check_out", "2026-05-21T11:00:00Z"), _event("check_out", "2026-05-21T12:00:00Z"),
           _event("check_in", "2026-05-21T23:00:00Z"), _event("check_out", "2026-05-22T01:00:00Z"),
           _event("check_in", "2026-05-23T08:00:00Z"), _event("check_out", "2026-05-23T08:00:00Z"),
           _event("check_in", "2026-05-23T08:00:00Z")]
    rows = activity.visit_sessions(decode.decoded_events(_messages(spark, evs))).orderBy("check_in_ts").collect()
    got = [(r["check_in_ts"].strftime("%d %H"), r["duration_seconds"]) for r in rows]
    assert got == [("21 09", None), ("21 10", 3600), ("21 23", 7200), ("23 08", None)]


def test_late_events_against_running_watermark(spark):
    rows = [_msg(0, _event("check_in", "2026-06-01T10:00:30Z"), "2026-06-01 10:00:31"),
            _msg(1, _event("check_in", "2026-06-01T10:03:20Z"), "2026-06-01 10:03:21"),
            _msg(2, _event("check_in", "2026-06-01T10:03:15Z"), "2026-06-01 10:03:22"),
            _msg(3, _event("check_in", "2026-06-01T10:03:05Z"), "2026-06-01 10:05:00"),
            _msg(4, _event("check_in", "2026-06-01T09:50:00Z"), "2026-06-01 10:07:00")]
    msgs = spark.createDataFrame(rows, schemas.EVENT_MESSAGE)
    got = {r["msg_offset"]: r["lateness_seconds"]
           for r in activity.late_events(decode.decoded_events(msgs, ("broker_ts",))).collect()}
    assert got == {3: 15, 4: 800}


def test_point_in_time_ttl_and_no_leak(spark):
    snaps = spark.createDataFrame([
        ("C1", "s", "c", 1.0, 1, 0.0, 1.0, dt.datetime(2026, 5, 1)),
        ("C1", "s", "c", 2.0, 2, 0.0, 2.0, dt.datetime(2026, 5, 5)),
    ], schemas.CLIENT_FEATURES)
    times = [dt.datetime(2026, 4, 30), dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 4, 23, 59, 59),
             dt.datetime(2026, 5, 5), dt.datetime(2026, 5, 12), dt.datetime(2026, 5, 12, 0, 0, 1)]
    lookups = spark.createDataFrame(
        [(i, "C1", t) for i, t in enumerate(times)] + [(99, None, times[3]), (98, "C9", times[3])],
        schemas.FEATURE_LOOKUP,
    )
    got = {r["lookup_id"]: r["avg_booking_value_30d"] for r in features.point_in_time_join(lookups, snaps).collect()}
    assert got == {0: None, 1: 1.0, 2: 1.0, 3: 2.0, 4: 2.0, 5: None, 99: None, 98: None}


def test_replay_messages_round_trip(spark):
    evs = [_event("check_in", "2026-06-01T10:00:00.5+03:00", zone=" Zona Ñandú "), _event("check_out", "2026-06-01T10:00:00Z", client=None)]
    decoded = decode.decoded_events(_messages(spark, evs))
    replay = activity.replay_messages(decoded)
    again = decode.decoded_events(replay.selectExpr(
        "0 AS topic_partition", "CAST(monotonically_increasing_id() AS BIGINT) AS msg_offset", "key AS msg_key",
        "value AS payload", "current_timestamp() AS broker_ts"))
    cols = ["event_id", "client_id", "event_type", "space_id", "workplace_id", "zone", "ts"]
    assert sorted(map(tuple, decoded.select(cols).collect()), key=str) == sorted(map(tuple, again.select(cols).collect()), key=str)
    values = [json.loads(r["value"]) for r in replay.collect()]
    assert all(set(v) == {"event_id", "client_id", "event_type", "space_id", "workplace_id", "zone", "event_ts"} for v in values)
    assert {v["event_ts"] for v in values} == {"2026-06-01T07:00:00Z", "2026-06-01T10:00:00Z"}


@pytest.mark.parametrize("payload_repeats", [1, 3])
def test_dedup_keeps_earliest_copy_and_null_ids(spark, payload_repeats):
    p1 = json.dumps(_event("check_in", "2026-06-01T10:00:00Z"))
    p2 = json.dumps(_event("check_in", "2026-06-01T10:00:01Z"))
    rows = [_msg(10 + i, p1, f"2026-06-01 10:00:0{5 - i}") for i in range(payload_repeats)] + [_msg(1, p2)]
    events = decode.decoded_events(spark.createDataFrame(rows, schemas.EVENT_MESSAGE), ("payload", "broker_ts"))
    out = activity.deduplicate_retries(events).collect()
    assert len(out) == 2
    assert min(r["msg_offset"] for r in out if r["ts"].second == 0) == 10 + payload_repeats - 1
