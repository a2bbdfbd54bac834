"""Silver cleaning, quality rules and client features on small hand-made bookings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import cleaning, features, quality
from deskpulse.sources import schemas

CLIENTS = [("U1", "freelancer", "Riga", "2024-01-01"), ("U2", "startup", "Oslo", "2024-01-01"),
           ("U3", "student", "Rome", "2024-01-01")]


def _booking(bid, client, status, hours, price, dt, created="2026-05-19T10:00:00Z"):
    return (bid, client, "LOC-1", "DSK-1", "SINGLE", status, "2026-05-22T10:00:00Z", "2026-05-22T12:00:00+00:00",
            hours, None if price is None else price / max(hours, 1), price, created, dt)


@pytest.fixture(scope="module")
def dirty(spark):
    import datetime as dt

    d20, d21 = dt.date(2026, 5, 20), dt.date(2026, 5, 21)
    rows = [
        _booking("K1", "U1", "COMPLETED", 2.0, 100.0, d20),
        _booking("K1", "U1", "CANCELLED", 2.0, 100.0, d21),
        _booking("K2", "U1", "COMPLETED", 1.0, 50.0, d20),
        _booking("K2", "U1", "COMPLETED", 1.0, -50.0, d21),
        _booking("K3", "U2", "ACTIVE", 0.0, 30.0, d21),
        _booking("K4", "U1", None, 0.05, 0.0, d21),
        _booking("K5", None, "PENDING", 1.0, 20.0, d21),
        _booking("K6", "U9", "ACTIVE", 1.0, 40.0, d21),
        _booking("K7", "U2", "ACTIVE", 1.0, None, d21),
    ]
    return spark.createDataFrame(rows, schemas.BOOKING_LOAD)


@pytest.fixture(scope="module")
def clients(spark):
    return spark.createDataFrame(CLIENTS, schemas.CLIENT_PROFILE)


def test_booking_rules_count_each_failure(dirty):
    res = {r["rule"]: r["unexpected_count"] for r in quality.evaluate_rules(dirty, quality.BOOKING_RULES).collect()}
    assert res == {"unique_booking_id": 2, "total_price_non_negative": 2, "hours_positive": 1,
                   "status_in_set": 2, "required_not_null": 1}


def test_nulls_ignored_and_stricter_hours(dirty):
    rules = [
        quality.Rule("price", "expect_between", "total_price", min_value=0.0, nulls="ignore"),
        quality.Rule("status", "expect_in_set", "status", value_set=("ACTIVE", "CANCELLED", "COMPLETED"), nulls="ignore"),
        quality.Rule("hours", "expect_between", "hours", min_value=0.1),
    ]
    res = {r["rule"]: r["unexpected_count"] for r in quality.evaluate_rules(dirty, rules).collect()}
    assert res == {"price": 1, "status": 1, "hours": 2}


def test_silver_keeps_latest_valid_copies(dirty):
    rows = {r["booking_id"]: r for r in cleaning.clean_bookings(dirty).collect()}
    assert sorted(rows) == ["K1", "K4", "K5", "K6"]
    assert rows["K1"]["status"] == "CANCELLED"
    relaxed = {r["booking_id"] for r in cleaning.clean_bookings(dirty, require_hours=False).collect()}
    assert relaxed == {"K1", "K3", "K4", "K5", "K6"}


def test_silver_is_idempotent(dirty):
    once = cleaning.clean_bookings(dirty)
    twice = cleaning.clean_bookings(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_non_iso_time_fails_the_job(spark, dirty):
    bad = dirty.limit(1).withColumn("created_at", F.lit("31/06/2026"))
    with pytest.raises(Exception, match="ISO-8601"):
        cleaning.clean_bookings(bad).collect()


def test_client_features_for_registered_clients(dirty, clients):
    silver = cleaning.clean_bookings(dirty)
    got = {r["client_id"]: (r["avg_booking_value_30d"], r["bookings_30d"], r["cancelled_booking_rate_30d"],
                            r["total_revenue_30d"]) for r in features.client_features(silver, clients).collect()}
    assert got == {"U1": (50.0, 2, 0.5, 100.0), "U2": (0.0, 0, 0.0, 0.0), "U3": (0.0, 0, 0.0, 0.0)}


def test_active_client_features(dirty, clients):
    silver = cleaning.clean_bookings(dirty)
    got = {r["client_id"]: (r["avg_booking_value_30d"], r["bookings_30d"], r["cancelled_booking_rate_30d"],
                            r["total_revenue_30d"]) for r in features.active_client_features(silver, clients).collect()}
    assert got == {"U1": (50.0, 2, 1.0, 100.0), "U9": (40.0, 1, 0.0, 40.0), None: (20.0, 1, 0.0, 20.0)}


def test_half_up_rounding_is_exact(spark, clients):
    import datetime as dt

    # 16 bookings, one cancelled: 1/16 = 0.0625 rounds half-up to 0.063.
    rows = [_booking(f"B{i}", "U1", "CANCELLED" if i == 0 else "COMPLETED", 1.0, 10.0, dt.date(2026, 5, 20))
            for i in range(16)]
    # Prices 1.00 and 1.01 average 1.005, which rounds half-up to 1.01.
    rows += [_booking("P1", "U2", "COMPLETED", 1.0, 1.00, dt.date(2026, 5, 20)),
             _booking("P2", "U2", "COMPLETED", 1.0, 1.01, dt.date(2026, 5, 20))]
    silver = cleaning.clean_bookings(spark.createDataFrame(rows, schemas.BOOKING_LOAD))
    got = {r["client_id"]: r for r in features.client_features(silver, clients).collect()}
    assert got["U1"]["cancelled_booking_rate_30d"] == 0.063
    assert got["U2"]["avg_booking_value_30d"] == 1.01
    assert got["U2"]["total_revenue_30d"] == 2.01


def test_profile_row_sorting_last_wins(spark):
    from deskpulse.operators.profiles import client_attributes

    rows = [("C1", "startup", "Riga ", "2024-01-01"), ("C1", "startup", "Riga", "2024-01-01"),
            ("C1", None, "Zurich", "2025-01-01"), ("C2", "Startup", None, None), ("C2", "Startup", None, None)]
    got = {r["client_id"]: (r["segment"], r["city"]) for r in
           client_attributes(spark.createDataFrame(rows, schemas.CLIENT_PROFILE)).collect()}
    assert got == {"C1": ("startup", "Riga "), "C2": ("Startup", None)}


def test_trailing_window_bounds(spark, clients):
    import datetime as dt

    rows = [
        _booking("T1", "U1", "COMPLETED", 1.0, 10.0, dt.date(2026, 6, 1), created="2026-05-31T03:00:00Z"),
        _booking("T2", "U1", "COMPLETED", 1.0, 20.0, dt.date(2026, 6, 1), created="2026-05-31T03:00:01Z"),
        _booking("T3", "U1", "COMPLETED", 1.0, 40.0, dt.date(2026, 6, 1), created="2026-06-30T03:00:00Z"),
        _booking("T4", "U1", "COMPLETED", 1.0, 80.0, dt.date(2026, 6, 1), created="2026-06-30T03:00:01Z"),
    ]
    silver = cleaning.clean_bookings(spark.createDataFrame(rows, schemas.BOOKING_LOAD))
    got = features.trailing_client_features(silver, clients).where("client_id = 'U1'").first()
    assert got["bookings_30d"] == 2 and got["total_revenue_30d"] == 60.0


def test_revenue_fact_keeps_unknown_clients(spark, dirty, clients):
    from deskpulse.operators.revenue import booking_revenue_fact

    fact = booking_revenue_fact(cleaning.clean_bookings(dirty), clients).collect()
    assert len(fact) == 4
    by_client = {r["client_id"]: r for r in fact}
    assert by_client["U9"]["segment"] is None and by_client[None]["city"] is None
    assert by_client["U1"]["segment"] == "freelancer"
