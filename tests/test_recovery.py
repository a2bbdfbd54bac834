"""Jobs that replace, merge or replay data: nothing is lost on failure, on a rerun or over several batches."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deskpulse.functions.ordering import last_per_key
from deskpulse.operators.cleaning import clean_bookings
from deskpulse.operators.decode import decode_messages, decoded_events
from deskpulse.operators.occupancy import occupancy_sliding
from deskpulse.operators.quality import contract_metrics
from deskpulse.plans import events, streams
from deskpulse.plans.features import materialize_online, trailing_features_by_day
from deskpulse.plans.history import merge_bronze_into_silver, read_silver
from deskpulse.sources import files, schemas
from tests.compare import assert_same_rows
from tests.conftest import data_root

FAILING = "raise_error('broken row')"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_failed_replacement_keeps_the_old_table(spark):
    files.replace_table(spark.range(3), "kept.numbers")
    with pytest.raises(Exception, match="broken row"):
        files.replace_table(spark.range(2).selectExpr(f"if(id = 1, {FAILING}, id) id"), "kept.numbers")
    assert spark.table("kept.numbers").count() == 3
    files.replace_table(spark.range(5), "kept.numbers")
    assert spark.table("kept.numbers").count() == 5


def test_failed_snapshot_keeps_the_old_one(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    files.write_snapshot(spark.range(3), path)
    with pytest.raises(Exception, match="broken row"):
        files.write_snapshot(spark.range(2).selectExpr(f"if(id = 1, {FAILING}, id) id"), path)
    assert spark.read.parquet(path).count() == 3


def history(spark, *clients):
    wide = [(c, "startup", "Riga", v, 1, 0.0, v, t) for c, v, t in clients]
    df = spark.createDataFrame(wide, "client_id string, segment string, city string, avg_booking_value_30d double, "
                                     "bookings_30d bigint, cancelled_booking_rate_30d double, total_revenue_30d double, t string")
    return df.withColumn("event_timestamp", F.to_timestamp("t")).select(*schemas.CLIENT_FEATURES.fieldNames())


def test_online_features_never_go_back(spark, tmp_path):
    online = str(tmp_path / "online")
    first, second = ("2026-06-15", "2026-06-22"), ("2026-06-22", "2026-06-29")
    offline = history(spark, ("a", 1.0, "2026-06-20"), ("a", 2.0, "2026-06-25"), ("b", 3.0, "2026-06-18"))
    after = rows(spark.read.parquet(materialize_online(spark, offline, [first, second], online)))
    assert [(r[0], r[3]) for r in after] == [("a", 2.0), ("b", 3.0)]
    assert rows(spark.read.parquet(materialize_online(spark, offline, [first], online))) == after
    others = history(spark, ("c", 4.0, "2026-06-26"))
    path = materialize_online(spark, others, [second], online)
    assert [r[0] for r in rows(spark.read.parquet(path))] == ["a", "b", "c"]


def test_streams_over_a_folder_in_several_batches_equal_the_batch(spark, tmp_path):
    topic = spark.read.parquet(f"{data_root('sf0.001')}/event_messages.parquet")
    root = str(tmp_path)
    # Topic segments land one after another, in order of arrival.
    ordered = topic.withColumn("segment", F.ntile(6).over(Window.orderBy("broker_ts")))
    for segment in range(1, 7):
        part = ordered.where(F.col("segment") == segment).drop("segment").coalesce(1)
        part.write.mode("append").parquet(f"{root}/event_messages.parquet")
    expected = rows(events.occupancy_sliding_batch(spark, root))
    assert expected
    assert rows(streams.occupancy_stream(spark, root, files_per_batch=2)) == expected
    assert rows(streams.occupancy_upsert_sink(spark, root, files_per_batch=2)) == expected


def test_streams_over_files_in_mixed_order_lose_nothing(spark, tmp_path):
    topic = spark.read.parquet(f"{data_root('sf0.001')}/event_messages.parquet")
    root = str(tmp_path)
    ordered = topic.withColumn("segment", F.ntile(5).over(Window.orderBy("broker_ts")))
    for segment in (4, 1, 5, 2, 3):
        part = ordered.where(F.col("segment") == segment).drop("segment").coalesce(1)
        part.write.mode("append").parquet(f"{root}/event_messages.parquet")
    expected = rows(events.occupancy_sliding_batch(spark, root))
    assert rows(streams.occupancy_stream(spark, root, files_per_batch=2)) == expected
    assert rows(streams.occupancy_upsert_sink(spark, root, files_per_batch=2)) == expected
    tumbling = occupancy_sliding(decoded_events(topic), "5 minutes", "5 minutes")
    assert rows(streams.occupancy_tumbling_stream(spark, root, files_per_batch=2)) == rows(tumbling)


GOOD = '{"client_id": "C1", "event_type": "check_in", "event_ts": "2026-06-01T08:00:00Z"}'


@pytest.mark.parametrize(("payload", "reason"), [
    (GOOD, None), (f"\t{GOOD}", None), (f"{GOOD}\r\n", None),
    (GOOD.replace('"', "'"), "invalid_json"), (GOOD.replace('"C1"', "NaN"), "invalid_json"),
    (GOOD + " junk }", "invalid_json"), (GOOD + GOOD, "invalid_json"), (f"{GOOD},{GOOD}", "invalid_json"),
    (GOOD.replace("Z", "Z\\n"), "bad_event_ts"),
])
def test_only_one_json_object_is_decoded(spark, payload, reason):
    messages = spark.createDataFrame([(payload,)], "payload string")
    assert decode_messages(messages).first()["reject_reason"] == reason


@pytest.mark.parametrize("column", schemas.CLIENT_FEATURES.fieldNames())
def test_contract_is_reported_without_a_column(spark, column):
    found = contract_metrics(history(spark, ("a", 1.0, "2026-06-20")).drop(column), "2026-06-20 01:00:00")
    metrics = {r["metric"]: r["passed"] for r in found.collect()}
    assert len(metrics) == 5 and not metrics["schema_mismatch"]


@pytest.mark.parametrize("inside", ["}],\"x\":[{}", "}],\"list\":[{}"])
def test_a_payload_cannot_close_the_list_around_it(spark, inside):
    payload = GOOD.rstrip("}") + inside  # deliberately corrupted, made up for the test
    messages = spark.createDataFrame([(payload,)], "payload string")
    assert decode_messages(messages).first()["reject_reason"] == "invalid_json"


def test_times_are_read_only_of_copies_that_count(spark, tmp_path):
    """Deliberately corrupted times, made up for the test, in a superseded and in an invalid copy."""

    def copy(booking, dt, created="2026-05-01T10:00:00Z", price=10.0):
        start = "2026-05-20T10:00:00Z"
        return (booking, "C1", "S", "W", "desk", "ACTIVE", start, start, 1.0, 10.0, price, created, date.fromisoformat(dt))

    rows = [
        copy("superseded", "2026-05-02", created="yesterday"), copy("superseded", "2026-05-03"),
        copy("invalid", "2026-05-02", created="soon", price=-1.0), copy("other", "2026-05-02", created="2026-05-02T03:00:00Z"),
    ]
    loads = spark.createDataFrame(rows, schemas.BOOKING_LOAD)
    merge_bronze_into_silver(spark, loads, str(tmp_path))
    assert_same_rows(read_silver(spark, str(tmp_path)).collect(), clean_bookings(loads).collect())
    profiles = spark.createDataFrame([("C1", "student", "Riga", None)], schemas.CLIENT_PROFILE)
    days = ["2026-05-03", "2026-05-31", "2026-06-01", "2026-06-02"]
    got = trailing_features_by_day(loads, profiles, days).select("day", "bookings_30d").collect()
    assert {str(r["day"]): r["bookings_30d"] for r in got} == dict(zip(days, [2, 2, 0, 0], strict=True))
    with pytest.raises(Exception, match="created_at is not an ISO-8601 instant"):
        trailing_features_by_day(loads, profiles, ["2026-05-02"]).collect()


def test_the_shuffle_carries_each_column_once(spark):
    rows = [("a", 1.0, "x"), ("a", float("nan"), "y"), ("a", None, "z"), ("b", float("nan"), "x"), ("b", None, "y")]
    newest = last_per_key(spark.createDataFrame(rows, "id string, price double, name string"), ["id"])
    assert [(r["id"], str(r["price"]), r["name"]) for r in newest.orderBy("id").collect()] == [("a", "1.0", "x"), ("b", "None", "y")]
    keys = newest._jdf.queryExecution().optimizedPlan().toString()
    assert keys.count("price#") and "row," not in keys
