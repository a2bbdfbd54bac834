"""Declared schemas of every dataset the jobs read or write.

Every read states its schema: inferring types from sample files would type
whole-number prices as ``long`` one day and ``double`` the next, and those
loads could then not be read together.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, I, B, TS, DT = StringType(), DoubleType(), LongType(), IntegerType(), BooleanType(), TimestampType(), DateType()

# One booking as landed in a daily load; times stay text until silver.
BOOKING_FIELDS = [
    ("booking_id", S), ("client_id", S), ("space_id", S), ("workplace_id", S),
    ("workplace_type", S), ("status", S), ("start_ts", S), ("end_ts", S),
    ("hours", D), ("price_per_hour", D), ("total_price", D), ("created_at", S),
]
BOOKING = _schema(*BOOKING_FIELDS)
BOOKING_LOAD = _schema(*BOOKING_FIELDS, ("dt", DT))

BOOKING_EVENT_FIELDS = [
    ("event_id", S), ("booking_id", S), ("client_id", S), ("space_id", S),
    ("event_type", S), ("event_ts", S), ("amount", D),
]
BOOKING_EVENT = _schema(*BOOKING_EVENT_FIELDS)
BOOKING_EVENT_LOAD = _schema(*BOOKING_EVENT_FIELDS, ("dt", DT))

CLIENT_PROFILE = _schema(("client_id", S), ("segment", S), ("city", S), ("registered_at", S))

WORKPLACE = _schema(
    ("workplace_id", S), ("space_id", S), ("zone", S), ("workplace_type", S),
    ("capacity", I), ("price_per_hour", D),
)

# One message of the workplace event topic.
EVENT_MESSAGE = _schema(
    ("topic_partition", I), ("msg_offset", L), ("msg_key", S), ("payload", S), ("broker_ts", TS),
)

# JSON payload of a workplace event; unknown fields are ignored. ``metadata`` is
# kept as raw JSON text, so a metadata value of an unexpected type never makes
# the whole message unreadable; ``device_id`` is extracted from it.
EVENT_PAYLOAD = StructType([
    StructField("event_id", S), StructField("client_id", S), StructField("event_type", S),
    StructField("space_id", S), StructField("workplace_id", S), StructField("zone", S),
    StructField("event_ts", S), StructField("metadata", S),
    StructField("_corrupt_record", S),
])

# Decoded workplace events.
WORKPLACE_EVENT = _schema(
    ("topic_partition", I), ("msg_offset", L), ("event_id", S), ("client_id", S),
    ("event_type", S), ("space_id", S), ("workplace_id", S), ("zone", S),
    ("event_ts", S), ("ts", TS), ("device_id", S), ("people_delta", I),
)

SILVER_BOOKING = _schema(
    ("booking_id", S), ("client_id", S), ("space_id", S), ("workplace_id", S),
    ("workplace_type", S), ("status", S), ("start_ts", TS), ("end_ts", TS),
    ("hours", D), ("price_per_hour", D), ("total_price", D), ("created_at", TS), ("dt", DT),
)

FEATURE_COLUMNS = [
    "avg_booking_value_30d", "bookings_30d", "cancelled_booking_rate_30d", "total_revenue_30d",
]

# The client feature contract: key, attributes, four features, timestamp.
CLIENT_FEATURES = _schema(
    ("client_id", S), ("segment", S), ("city", S), ("avg_booking_value_30d", D),
    ("bookings_30d", L), ("cancelled_booking_rate_30d", D), ("total_revenue_30d", D),
    ("event_timestamp", TS),
)

# The feature view served online: single-precision features.
FEATURE_VIEW = _schema(
    ("client_id", S), ("event_timestamp", TS), ("segment", S), ("city", S),
    ("avg_booking_value_30d", FloatType()), ("bookings_30d", L),
    ("cancelled_booking_rate_30d", FloatType()), ("total_revenue_30d", FloatType()),
)

FEATURE_LOOKUP = _schema(("lookup_id", L), ("client_id", S), ("lookup_ts", TS))

EXPECTATION_RULE = _schema(
    ("rule_id", S), ("suite", S), ("expectation", S), ("column_name", S),
    ("min_value", D), ("max_value", D), ("strict_min", B), ("value_set", ArrayType(S)), ("nulls", S),
)

REVENUE_FACT = _schema(
    ("client_id", S), ("segment", S), ("city", S), ("space_id", S), ("workplace_type", S),
    ("status", S), ("total_price", D), ("hours", D), ("event_date", DT),
)

OCCUPANCY = _schema(
    ("window_start", TS), ("window_end", TS), ("space_id", S), ("zone", S),
    ("people_delta", L), ("event_count", L),
)

QUALITY_RESULT = _schema(
    ("dt", DT), ("rule", S), ("unexpected_count", L), ("success", B), ("rows", L), ("load_passed", B),
)
