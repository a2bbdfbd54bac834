"""Decoding workplace event messages from the topic.

A message is decoded when its payload is a JSON object and its ``event_ts``
parses as an ISO-8601 instant; everything else is quarantined with a reason.
Decoding is a pure projection (no shuffle), so the same code serves batch
replays and streaming queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from deskpulse.functions.events import people_delta
from deskpulse.functions.time import parse_iso, to_whole_second
from deskpulse.sources import schemas

INVALID_JSON = "invalid_json"
MISSING_EVENT_TS = "missing_event_ts"
BAD_EVENT_TS = "bad_event_ts"

_LISTED_PAYLOAD = StructType([
    StructField("list", ArrayType(StructType([f for f in schemas.EVENT_PAYLOAD if f.name != "_corrupt_record"]))),
    StructField("_corrupt_record", StringType()),
])

_PAYLOAD_FIELDS = ["event_id", "client_id", "event_type", "space_id", "workplace_id", "zone", "event_ts"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded fields and ``reject_reason`` (NULL when decoded).

    Reasons, first that applies: ``invalid_json`` (payload NULL, malformed, or
    not a JSON object), ``missing_event_ts`` (absent or null), ``bad_event_ts``
    (present but not an ISO-8601 instant, empty text included). Field values are
    the JSON-unescaped strings, untrimmed; extra fields are ignored.

    The payload is parsed once per message. The decoded fields are emitted by a
    one-row ``inline`` generator: a later filter on them (every consumer keeps
    only decoded rows) then stays above the generator instead of being pushed
    down with the JSON parse inlined into it once per referenced field.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Spark's parser stops behind the first value. Inside a list, text behind the object is an error.
    listed = F.concat(F.lit('{"list":['), F.col("payload"), F.lit("]}"))
    parsed = F.from_json(listed, _LISTED_PAYLOAD, options | {"columnNameOfCorruptRecord": "_corrupt_record"})
    with_list = messages.select(*messages.columns, parsed.alias("_l"))
    with_json = with_list.withColumn("_j", F.when(F.size("_l.list") == 1, F.col("_l.list")[0])).withColumn(
        "_ts", to_whole_second(parse_iso(F.col("_j.event_ts")))
    )
    # A payload that closes the list itself could smuggle in more; then other keys follow, or the same again.
    stays_inside = ~F.col("payload").contains("]") | (F.json_object_keys(listed) == F.array(F.lit("list")))
    body = F.trim(F.col("payload"), F.lit(" \t\r\n"))
    is_object = F.coalesce(
        body.startswith("{") & body.endswith("}") & F.col("_j").isNotNull() & F.col("_l._corrupt_record").isNull() & stays_inside,
        F.lit(False),
    )
    ts = F.col("_ts")
    reason = (
        F.when(~is_object, F.lit(INVALID_JSON))
        .when(F.col("_j.event_ts").isNull(), F.lit(MISSING_EVENT_TS))
        .when(ts.isNull(), F.lit(BAD_EVENT_TS))
    )
    fields = F.struct(
        *[F.col(f"_j.{c}").alias(c) for c in _PAYLOAD_FIELDS],
        ts.alias("ts"),
        F.get_json_object(F.col("_j.metadata"), "$.device_id").alias("device_id"),
        people_delta(F.col("_j.event_type")).alias("people_delta"),
        reason.alias("reject_reason"),
    )
    return with_json.select(*messages.columns, F.inline(F.array(fields)))


def decoded_events(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The decoded workplace events, one row per decoded message (retries included)."""
    cols = [*schemas.WORKPLACE_EVENT.fieldNames(), *extra]
    return decode_messages(messages).where(F.col("reject_reason").isNull()).select(*cols)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """The quarantine: partition, offset, arrival time and reason of each rejected message."""
    return (
        decode_messages(messages)
        .where(F.col("reject_reason").isNotNull())
        .select("topic_partition", "msg_offset", "broker_ts", F.col("reject_reason").alias("reason"))
    )


def decode_error_report(messages: DataFrame) -> DataFrame:
    """Rejected messages per hour of arrival (UTC) and reason."""
    return (
        rejected_messages(messages)
        .groupBy(F.date_trunc("hour", "broker_ts").alias("hour"), "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def topic_backlog(messages: DataFrame) -> DataFrame:
    """Per topic partition and hour of arrival (UTC): messages landed, decoded and left over."""
    keys = ["topic_partition", F.date_trunc("hour", "broker_ts").alias("hour")]
    counts = decode_messages(messages).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(F.col("reject_reason").isNull()).alias("decoded")
    )
    return counts.withColumn("backlog", F.col("landed") - F.col("decoded"))
