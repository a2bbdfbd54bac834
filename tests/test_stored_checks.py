"""Stored check results, extended load by load, against the rules run over all loads at once."""

from __future__ import annotations

import pytest

from deskpulse.operators.quality import BOOKING_EVENT_RULES, BOOKING_RULES, Rule, evaluate_rules
from deskpulse.operators.stored_checks import extend_checks, read_checks
from deskpulse.plans import quality
from deskpulse.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_root

COLUMNS = ["rule", "evaluated", "unexpected_count", "success"]


@pytest.mark.parametrize(("table", "rules"), [("booking_loads", BOOKING_RULES), ("booking_events", BOOKING_EVENT_RULES)])
def test_results_of_many_loads_add_up(spark, tmp_path, table, rules):
    loads = read_table(spark, data_root("odd"), table)
    days = [r["dt"] for r in loads.select("dt").distinct().orderBy("dt").collect()]
    for day in (days[len(days) // 3], days[len(days) // 2], days[-1], days[-1]):
        extend_checks(loads.where(loads["dt"] <= day), rules, str(tmp_path))
    assert_same_rows(read_checks(spark, str(tmp_path)).collect(), evaluate_rules(loads, rules).select(*COLUMNS).collect())


def test_earlier_loads_are_read_only_for_possible_repeats(spark, tmp_path):
    rules = [Rule("unique_id", "expect_unique", "id"), Rule("unique_known_id", "expect_unique", "id", nulls="ignore")]
    # Made-up loads: the second has new ids only, the third repeats one and NULL.
    rows = [("a", 1), ("b", 1), (None, 1), ("c", 2), ("c", 2), ("d", 3), ("b", 3), (None, 3)]
    loads = spark.createDataFrame(rows, "id string, day int").selectExpr("id", "date_add(DATE '2026-01-01', day) dt")
    read = [extend_checks(loads.where(f"dt <= DATE '2026-01-0{day}'"), rules, str(tmp_path)) for day in (2, 3, 4)]
    assert read == [[], [], ["unique_id", "unique_known_id"]]
    got = {r["rule"]: (r["evaluated"], r["unexpected_count"]) for r in read_checks(spark, str(tmp_path)).collect()}
    assert got == {"unique_id": (8, 3), "unique_known_id": (6, 2)}


def test_event_history_checks_cover_all_loads(spark):
    events = read_table(spark, data_root("sf0.001"), "booking_events")
    got = quality.booking_event_history_checks(spark, data_root("sf0.001")).collect()
    assert_same_rows(got, evaluate_rules(events, BOOKING_EVENT_RULES).select(*COLUMNS).collect())
