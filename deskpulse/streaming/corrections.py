"""Streaming occupancy that loses no late event: windows when they close, corrections after that.

The sink keeps its own log, apart from the stream's checkpoint. Each entry holds a version, the last
offset taken from every topic partition and the greatest event time so far. A micro-batch takes only
messages behind these offsets and counts when its entry is written, so one that is repeated, or a
replay after the checkpoint was lost, adds nothing twice.

    <sink>/log              the entries
    <sink>/version=N/state=published    windows that closed with version N, with all their events on time
    <sink>/version=N/state=late         corrections: events that came after their window had closed
    <sink>/version=N/state=open         what the windows still open hold so far; only the last version counts
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.operators.activity import ARRIVAL, with_earlier_peak
from deskpulse.operators.decode import decoded_events
from deskpulse.operators.occupancy import SLIDE, WINDOW
from deskpulse.session import written
from deskpulse.sources.files import path_exists

ALLOWANCE_SECONDS = 10
#: The event time, in seconds, that the end of input stands for.
END_OF_INPUT = 253_402_214_400
KEYS = ["window_start", "window_end", "space_id", "zone"]
ON_TIME = ["people_delta", "event_count"]
LATE = ["late_people_delta", "late_event_count"]
_LOG = "version int, offsets map<int, long>, peak long"
_COUNTS = "window_start timestamp, window_end timestamp, space_id string, zone string, " + ", ".join(f"{m} long" for m in ON_TIME + LATE)


def last_entry(spark: SparkSession, sink: str) -> Row | None:
    """The newest entry of the sink's log."""
    if not path_exists(spark, f"{sink}/log"):
        return None
    return spark.read.schema(_LOG).parquet(f"{sink}/log").orderBy(F.desc("version")).first()


def _open_windows(spark: SparkSession, sink: str, version: int) -> DataFrame:
    stored = spark.read.schema(f"{_COUNTS}, state string").parquet(f"{sink}/version={version}")
    return stored.where("state = 'open'").select(*KEYS, *ON_TIME, *LATE)


def _publish(held: DataFrame, late: DataFrame, sink: str, entry: tuple[int, dict[int, int], int | None]) -> None:
    """Write ``held``, the counts of open windows, parted by whether these have closed by now, and ``late``; then the log entry."""
    spark, (version, _, peak) = held.sparkSession, entry
    # An event is on time for a window that ends behind the watermark, so none is once that has reached the end.
    closed = F.unix_seconds("window_end") <= F.lit(peak) - ALLOWANCE_SECONDS
    held = held.withColumn("state", F.when(closed, "published").otherwise("open"))
    rows = held.union(late.withColumn("state", F.lit("late")))
    rows.write.mode("overwrite").partitionBy("state").parquet(f"{sink}/version={version}")
    spark.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").parquet(f"{sink}/log")


def add_messages(messages: DataFrame, sink: str, size: str = WINDOW, slide: str = SLIDE) -> None:
    """Take new topic messages into the sink.

    Whether an event is late for a window depends on the greatest event time of all messages that
    arrived before it, not on how the messages are cut into batches. Each batch must hold the messages
    that follow those of the batch before in their partition.
    """
    spark = messages.sparkSession
    version, offsets, peak = last_entry(spark, sink) or (0, {}, None)
    if offsets:
        taken = F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair])[F.col("topic_partition")]
        messages = messages.where(F.coalesce(F.col("msg_offset") > taken, F.lit(True)))
    newest = {r[0]: r[1] for r in messages.groupBy("topic_partition").agg(F.max("msg_offset")).collect()}
    if not newest:
        return
    events = decoded_events(messages, ("broker_ts",)).select(*ARRIVAL, "ts", "space_id", "zone", "people_delta")
    watermark = F.greatest(F.unix_seconds("earlier_peak"), F.lit(peak).cast("long")) - ALLOWANCE_SECONDS
    windows = with_earlier_peak(events).select("*", F.window("ts", size, slide).alias("w"), watermark.alias("watermark"))
    on_time = F.coalesce(F.col("watermark") < F.unix_seconds("w.end"), F.lit(True))
    counts = windows.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "space_id", "zone").agg(
        F.coalesce(F.sum(F.when(on_time, F.col("people_delta"))), F.lit(0)).alias("people_delta"),
        F.count_if(on_time).alias("event_count"),
        F.coalesce(F.sum(F.when(~on_time, F.col("people_delta"))), F.lit(0)).alias("late_people_delta"),
        F.count_if(~on_time).alias("late_event_count"),
        F.unix_seconds(F.max("ts")).alias("latest"),
    )
    counts = written(counts, "occupancy_counts")
    peak = max((p for p in (peak, counts.agg(F.max("latest")).first()[0]) if p is not None), default=None)
    zero = F.lit(0).cast("long")
    late = counts.where("late_event_count > 0").select(*KEYS, *[zero.alias(m) for m in ON_TIME], *LATE)
    held = counts.where("event_count > 0").select(*KEYS, *ON_TIME, *[zero.alias(m) for m in LATE])
    if version:
        held = held.union(_open_windows(spark, sink, version))
    held = held.groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in ON_TIME + LATE])
    _publish(held, late, sink, (version + 1, offsets | newest, peak))


def end_input(spark: SparkSession, sink: str) -> None:
    """Publish the windows still open. Events that come after this are late for all windows."""
    last = last_entry(spark, sink)
    if last and last["peak"] != END_OF_INPUT:
        held = _open_windows(spark, sink, last["version"])
        _publish(held, held.limit(0), sink, (last["version"] + 1, last["offsets"], END_OF_INPUT))


def start_corrected(messages: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Stream the messages that are there now into the sink."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.foreachBatch(lambda batch, _: add_messages(batch, sink)).start()


def read_published(spark: SparkSession, sink: str) -> DataFrame:
    """What was published: each closed window once, and its corrections as rows of their own (state ``late``)."""
    last = last_entry(spark, sink)
    if last is None:
        return spark.createDataFrame([], f"{_COUNTS}, state string")
    rows = spark.read.schema(f"{_COUNTS}, state string, version int").option("basePath", sink)
    found = rows.parquet(f"{sink}/version=*").where(F.col("version") <= last["version"]).where("state <> 'open'")
    return found.drop("version")


def corrected_occupancy(spark: SparkSession, sink: str) -> DataFrame:
    """One row per window, space and zone: the counts published when it closed, and those of its corrections."""
    return read_published(spark, sink).groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in ON_TIME + LATE])
