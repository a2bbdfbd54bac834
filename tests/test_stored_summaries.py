"""Jobs that store summaries, versions and exports, against plain versions and the laws that tie them to other jobs."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from deskpulse.operators.cleaning import bookings_as_of
from deskpulse.plans import bookings, events, history, publish
from deskpulse.sources import files, schemas
from deskpulse.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_backlog_adds_up(spark, folder):
    got = events.topic_backlog_by_hour(spark, data_root(folder)).collect()
    assert sum(r["landed"] for r in got) == read_table(spark, data_root(folder), "event_messages").count()
    rejected = defaultdict(int)
    for r in events.event_decode_error_report(spark, data_root(folder)).collect():
        rejected[r["hour"]] += r["messages"]
    backlog = defaultdict(int)
    for r in got:
        backlog[r["hour"]] += r["backlog"]
    assert {h: n for h, n in backlog.items() if n} == rejected
    landed = duck(data_root(folder)).execute(
        "SELECT topic_partition, date_trunc('hour', broker_ts) h, count(*) FROM event_messages GROUP BY ALL"
    ).fetchall()
    assert_same_rows([r[:3] for r in got], landed)


@pytest.mark.parametrize("folder", FOLDERS)
def test_metrics_cube_equals_duckdb_and_the_single_queries(spark, folder):
    root = data_root(folder)
    got = bookings.booking_metrics_cube(spark, root)
    fact = bookings.booking_revenue_fact(spark, root).toPandas()
    con = duck(root)
    con.register("fact", fact)
    dims = ["segment", "city", "space_id", "workplace_type", "status"]
    named = ", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in dims)
    expected = con.execute(
        f"SELECT concat_ws(',', {named}), {', '.join(dims)}, sum(round(total_price * 100)) / 100, avg(total_price),"
        f" count(client_id), count(DISTINCT client_id) FROM fact GROUP BY CUBE ({', '.join(dims)})"
    ).fetchall()
    assert_same_rows(got.collect(), expected)
    assert got.select("dimensions").distinct().count() == 32
    by_city = got.where("dimensions = 'city'").select("city", "total_revenue", "booking_count", "client_count")
    assert_same_rows(by_city.collect(), bookings.revenue_by_city(spark, root).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_clients_are_within_three_percent(spark, folder):
    seen = defaultdict(set)
    for r in events.workplace_events_decoded(spark, data_root(folder)).where("client_id is not null").collect():
        seen[r["space_id"], r["ts"].date()].add(r["client_id"])
    last = max(day for _, day in seen)
    exact = {}
    for space, first in seen:
        for day in (first + timedelta(days=i) for i in range(28)):
            if day <= last:
                active = lambda n: len(set().union(*(seen.get((space, day - timedelta(days=i)), ()) for i in range(n))))
                exact[space, day] = (active(7), active(28))
    got = {(r[0], r[1]): r[2:] for r in events.active_clients_trailing(spark, data_root(folder)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(g - e) <= 0.03 * e for key in got for g, e in zip(got[key], exact[key], strict=True))


@pytest.mark.parametrize("folder", FOLDERS)
def test_booking_history_holds_every_past_state(spark, folder, tmp_path):
    loads = read_table(spark, data_root(folder), "booking_loads")
    whole = history.silver_bookings_history(spark, data_root(folder))
    for last in ("2026-03-20", "2026-03-21", "2026-05-02", "2026-05-02", "2026-06-30"):
        history.extend_booking_history(spark, loads.where(f"dt <= DATE '{last}'"), str(tmp_path))
    stepwise = history.read_booking_history(spark, str(tmp_path))
    assert_same_rows(stepwise.collect(), whole.collect())
    assert len(history.finished_extensions(spark, str(tmp_path))) == 4
    for day in ("2026-03-20", "2026-04-15", "2026-06-30"):
        then = stepwise.where(f"valid_from <= DATE '{day}' and (valid_to is null or valid_to > DATE '{day}')").drop("valid_from", "valid_to")
        assert_same_rows(then.collect(), bookings_as_of(loads, day).drop("dt").collect())


def test_client_dimension_is_conformed(spark, tmp_path):
    rows = [
        ("a", " Startup ", "Riga", "2026-01-02"), ("a", "startup", "Riga ", "2026-01-02"), ("a", "startup", None, "2026-02-30"),
        ("b", "\t", "Old, \"new\"\r\ntown \\", "1.2.2026"), (" b", "STUDENT", "São  Paulo", None), ("", "x", "\n", "2026-01-02 "),
    ]
    files.export_csv(spark.createDataFrame(rows, schemas.CLIENT_PROFILE), f"{tmp_path}/csv")
    got = {tuple(r) for r in publish.load_client_dimension(spark, f"{tmp_path}/csv", f"{tmp_path}/table").collect()}
    assert got == {
        ("a", "startup", "Riga", date(2026, 1, 2), 2), ("b", None, "Old, \"new\"\r\ntown \\", None, 1),
        (" b", "student", "São  Paulo", None, 1), ("", "x", None, None, 1),
    }


def plain_room_fit(spark, root):
    """Party sizes by adding up a client's badges of the day at every moment of a booking."""
    gate, seen = defaultdict(list), set()
    decoded = events.decode.decoded_events(read_table(spark, root, "gate_messages"), ("payload",)).collect()
    for e in decoded:
        if e["payload"] not in seen:
            seen.add(e["payload"])
            gate[e["client_id"], e["workplace_id"], e["ts"].date()].append((e["ts"], e["people_delta"]))
    first, last = min(e["ts"] for e in decoded), max(e["ts"] for e in decoded)
    seats = defaultdict(int)
    for w in read_table(spark, root, "workplaces").collect():
        seats[w["workplace_id"]] = max(seats[w["workplace_id"]], w["capacity"] or 0)
    parties = defaultdict(list)
    for b in bookings.bronze_to_silver_bookings(spark, root).collect():
        start, end = b["start_ts"], b["end_ts"]
        if b["client_id"] is None or b["status"] == "CANCELLED" or None in (start, end) or seats[b["workplace_id"]] <= 1:
            continue
        if first <= start < end <= last:
            size, moment = 0, start
            days = {start.date() + timedelta(days=i) for i in range((end - start).days + 2)}
            badges = [m for d in days for m in gate.get((b["client_id"], b["workplace_id"], d), [])]
            for moment in [start, *(ts for ts, _ in badges if start < ts < end)]:
                size = max(size, sum(n for ts, n in badges if datetime.combine(moment.date(), datetime.min.time()) <= ts <= moment))
            parties[b["workplace_id"]].append(size)
    for room, sizes in parties.items():
        came = [s for s in sizes if s]
        mean = sum(came) / len(came) if came else None
        yield room, seats[room], len(sizes), len(came), mean, mean and mean / seats[room]


@pytest.mark.parametrize("folder", FOLDERS)
def test_room_fit_equals_a_plain_count(spark, folder):
    got = events.meeting_room_fit(spark, data_root(folder)).collect()
    assert sum(r["attended"] for r in got) > 0
    assert_same_rows(got, list(plain_room_fit(spark, data_root(folder))))


@pytest.mark.parametrize("folder", FOLDERS)
def test_nightly_run_stores_what_it_builds(spark, folder, tmp_path):
    got = publish.nightly_publish(spark, data_root(folder), str(tmp_path)).collect()
    report = {r["dataset"]: (r["rows"], r["control_total"]) for r in got}
    assert len(report) == 7 and report["silver_bookings"] == report["booking_revenue"]
    assert report["workplace_events"] == (events.workplace_events_decoded(spark, data_root(folder)).count(), None)
    serving = spark.read.parquet(f"{tmp_path}/serving/booking_revenue")
    assert_same_rows(serving.collect(), bookings.booking_revenue_fact(spark, data_root(folder)).collect())
    again = publish.nightly_publish(spark, data_root(folder), str(tmp_path))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, got), key=str)
    assert spark.read.parquet(f"{tmp_path}/lineage").count() == 14
