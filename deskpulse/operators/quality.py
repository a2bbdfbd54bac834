"""Data quality rules as aggregate expressions.

A rule is a pair of aggregates: how many rows it evaluated and how many were
unexpected. All rules of a table are evaluated in one ``agg`` (one scan), and
``groupBy`` turns the same expressions into per-load checks. Results are
unpivoted into one row per rule with ``inline``.
"""

from __future__ import annotations

from collections.abc import Callable

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from deskpulse.sources import schemas


@dataclass(frozen=True)
class Rule:
    """One expectation on one column.

    ``kind`` is expect_unique, expect_not_null, expect_between or expect_in_set.
    ``nulls="fail"`` counts NULL (and NaN) cells as unexpected; ``"ignore"``
    skips them. NULL bounds are open.
    """

    name: str
    kind: str
    column: str
    min_value: float | None = None
    max_value: float | None = None
    strict_min: bool = False
    value_set: tuple[str, ...] = field(default_factory=tuple)
    nulls: str = "fail"
    columns: tuple[str, ...] = field(default_factory=tuple)  # extra columns for expect_not_null


def _is_null(c: str, dtype: DataType) -> Column:
    col = F.col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def unique_value(rule: Rule, schema: StructType) -> Column:
    """What an expect_unique rule compares: the value in a struct, or NULL for rows that it skips."""
    null = _is_null(rule.column, schema[rule.column].dataType)
    # NULL (and NaN) is one value; the struct wrapper makes count_distinct count it.
    value = F.struct(F.when(~null, F.col(rule.column)).alias("v"))
    return F.when(~null, value) if rule.nulls == "ignore" else value


def rule_aggregates(rule: Rule, schema: StructType) -> tuple[Column, Column]:
    """``(evaluated, unexpected)`` aggregate columns for a rule on a table with ``schema``."""
    dtype = schema[rule.column].dataType
    null = _is_null(rule.column, dtype)
    skip = null if rule.nulls == "ignore" else F.lit(False)
    evaluated = F.count_if(~skip)
    col = F.col(rule.column)
    if rule.kind == "expect_unique":
        return evaluated, evaluated - F.count_distinct(unique_value(rule, schema))
    if rule.kind == "expect_not_null":
        nulls = null
        for extra in rule.columns:
            nulls = nulls | _is_null(extra, schema[extra].dataType)
        return evaluated, F.count_if(~skip & nulls)
    if rule.kind == "expect_between":
        ok = F.lit(True)
        if rule.min_value is not None:
            ok = ok & ((col > F.lit(rule.min_value)) if rule.strict_min else (col >= F.lit(rule.min_value)))
        if rule.max_value is not None:
            ok = ok & (col <= F.lit(rule.max_value))
        return evaluated, F.count_if(~skip & (null | ~ok))
    if rule.kind == "expect_in_set":
        ok = col.isin(list(rule.value_set))
        return evaluated, F.count_if(~skip & (null | ~F.coalesce(ok, F.lit(False))))
    raise ValueError(f"unknown expectation {rule.kind!r}")


def evaluate_rules(df: DataFrame, rules: list[Rule], by: list[str] | None = None) -> DataFrame:
    """One row per rule (and per ``by`` group): rule, evaluated, unexpected_count, success.

    All rules run in one aggregate over ``df``.
    """
    by = by or []
    aggs = []
    for i, rule in enumerate(rules):
        evaluated, unexpected = rule_aggregates(rule, df.schema)
        aggs += [evaluated.alias(f"e{i}"), unexpected.alias(f"u{i}")]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    agg = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    per_rule = F.array(*[
        F.struct(
            F.lit(r.name).alias("rule"),
            F.col(f"e{i}").cast("long").alias("evaluated"),
            F.col(f"u{i}").cast("long").alias("unexpected_count"),
        )
        for i, r in enumerate(rules)
    ])
    all_pass = F.lit(True)
    for i in range(len(rules)):
        all_pass = all_pass & (F.col(f"u{i}") == 0)
    out = agg.select(*by, "rows", all_pass.alias("all_success"), F.inline(per_rule))
    return out.withColumn("success", F.col("unexpected_count") == 0)


# --- the booking and booking-event gates ----------------------------------------------------

BOOKING_RULES = [
    Rule("unique_booking_id", "expect_unique", "booking_id"),
    Rule("total_price_non_negative", "expect_between", "total_price", min_value=0.0),
    Rule("hours_positive", "expect_between", "hours", min_value=0.0, strict_min=True),
    Rule("status_in_set", "expect_in_set", "status", value_set=("ACTIVE", "CANCELLED", "COMPLETED")),
    Rule("required_not_null", "expect_not_null", "client_id", columns=("space_id", "workplace_id", "created_at")),
]

BOOKING_EVENT_RULES = [
    Rule("unique_event_id", "expect_unique", "event_id"),
    Rule("amount_non_negative", "expect_between", "amount", min_value=0.0),
    Rule("event_type_in_set", "expect_in_set", "event_type", value_set=("booking_confirmed", "booking_cancelled")),
]


def load_checks(loads: DataFrame, rules: list[Rule], by: str = "dt") -> DataFrame:
    """Per load date and rule: unexpected_count, success, rows and load_passed (all rules pass).

    One aggregate over all loads; rows of a load are counted each time they repeat.
    """
    per_rule = evaluate_rules(loads, rules, [by])
    return per_rule.select(
        by, "rule", "unexpected_count", "success", "rows", F.col("all_success").alias("load_passed")
    )


def quality_report(checks: DataFrame, suite: str, checked_at=None) -> DataFrame:
    """The report document per load: suite, success, statistics, per-rule results, checked_at."""
    when = F.current_timestamp() if checked_at is None else F.lit(checked_at).cast("timestamp")
    return checks.groupBy("dt").agg(
        F.bool_and("success").alias("success"),
        F.struct(
            F.count(F.lit(1)).alias("evaluated"),
            F.count_if("success").alias("successful"),
            F.count_if(~F.col("success")).alias("unsuccessful"),
        ).alias("statistics"),
        F.sort_array(F.collect_list(F.struct(
            F.col("rule").alias("expectation"), "success",
            F.concat(F.lit("unexpected_count="), F.col("unexpected_count").cast("string")).alias("details"),
        ))).alias("results"),
    ).select(F.lit(suite).alias("suite"), "dt", "success", "statistics", "results", when.alias("checked_at"))


# --- rules given as data --------------------------------------------------------------------

def rules_from_rows(rows) -> list[Rule]:
    """Rules from rows of an expectation_rules table (collected: a small, fixed configuration)."""
    out = []
    for r in rows:
        out.append(Rule(
            name=r["rule_id"], kind=r["expectation"], column=r["column_name"],
            min_value=r["min_value"], max_value=r["max_value"], strict_min=bool(r["strict_min"]),
            value_set=tuple(r["value_set"] or ()), nulls=r["nulls"],
        ))
    return out


def run_suite(df: DataFrame, rules: list[Rule], suite: str) -> DataFrame:
    """rule_id, suite, unexpected_count, evaluated, success for every rule, in one pass over ``df``."""
    if not rules:
        return df.sparkSession.createDataFrame([], "rule_id string, suite string, unexpected_count bigint, evaluated bigint, success boolean")
    res = evaluate_rules(df, rules)
    return res.select(
        F.col("rule").alias("rule_id"), F.lit(suite).alias("suite"), "unexpected_count", "evaluated", "success"
    )


# --- the client features data contract ------------------------------------------------------

CONTRACT_THRESHOLDS = {
    "schema_mismatch": 0.0,
    "duplicate_client_id": 0.0,
    "null_required_fields": 0.0,
    "negative_avg_booking_value": 0.0,
    "freshness_lag_hours": 4.0,
}


def schema_mismatches(df: DataFrame, contract: StructType = schemas.CLIENT_FEATURES) -> int:
    """Contract columns missing from ``df`` or of another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    return sum(1 for f in contract.fields if have.get(f.name) != f.dataType)


def contract_metrics(features: DataFrame, now, contract: StructType = schemas.CLIENT_FEATURES) -> DataFrame:
    """metric, value, threshold, passed for the client feature contract; every metric reported.

    The row-level metrics are one aggregate over the table.
    """
    now_c = F.lit(now).cast("timestamp") if not isinstance(now, Column) else now
    # Missing columns count as schema mismatches; NULL cells are counted in the present ones.
    required = [f.name for f in contract.fields if f.name in features.columns]
    nulls = sum((F.count_if(F.col(c).isNull()) for c in required), F.lit(0))

    def measured(column: str, value: Callable[[], Column], name: str) -> Column:
        # A metric of a missing column has no value and fails; the others are still reported.
        return (value() if column in features.columns else F.max(F.lit(None))).cast("double").alias(name)

    lag = lambda: (F.unix_micros(now_c) - F.unix_micros(F.max("event_timestamp"))) / F.lit(3_600_000_000.0)
    agg = features.agg(
        measured("client_id", lambda: F.count(F.lit(1)) - F.count_distinct(F.struct("client_id")), "duplicate_client_id"),
        nulls.cast("double").alias("null_required_fields"),
        measured("avg_booking_value_30d", lambda: F.count_if(F.col("avg_booking_value_30d") < 0), "negative_avg_booking_value"),
        measured("event_timestamp", lag, "freshness_lag_hours"),
    )
    mismatch = float(schema_mismatches(features, contract))
    metrics = F.array(
        F.struct(F.lit("schema_mismatch").alias("metric"), F.lit(mismatch).alias("value")),
        *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in
          ("duplicate_client_id", "null_required_fields", "negative_avg_booking_value", "freshness_lag_hours")],
    )
    rows = agg.select(F.inline(metrics))
    thresholds = F.create_map(*[x for k, v in CONTRACT_THRESHOLDS.items() for x in (F.lit(k), F.lit(v))])
    rows = rows.withColumn("threshold", thresholds[F.col("metric")])
    return rows.withColumn("passed", F.coalesce(F.col("value") <= F.col("threshold"), F.lit(False)))


def daily_store_quality(history: DataFrame) -> DataFrame:
    """Per UTC day of event_timestamp: rows, duplicate client ids, NULL required cells,
    negative averages and whether all three counts are zero."""
    required = schemas.CLIENT_FEATURES.fieldNames()
    nulls = sum((F.count_if(F.col(c).isNull()) for c in required), F.lit(0))
    agg = history.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("client_id"))).alias("duplicate_client_id"),
        nulls.cast("long").alias("null_required_fields"),
        F.count_if(F.col("avg_booking_value_30d") < 0).alias("negative_avg"),
    )
    return agg.withColumn(
        "passed",
        (F.col("duplicate_client_id") == 0) & (F.col("null_required_fields") == 0) & (F.col("negative_avg") == 0),
    )
