"""Streaming occupancy over the workplace event topic.

The pipeline is the batch one on a streaming DataFrame:

    topic -> decode (projection) -> withWatermark(ts, 10 s)
          -> groupBy(window(ts, 5 min, 1 min), space_id, zone) -> sink

In append mode each window is emitted once, after the watermark passes its
end; state older than the watermark is dropped. Rows more than 10 seconds
behind the watermark may be dropped (the allowance of the job). A replay of
more files than one micro-batch takes waits for as long as its files overlap
in event time instead, so it drops none.

End of input. A finite replay leaves its last windows open because nothing
moves the watermark past them. The replay therefore ends with an
end-of-input marker message whose event time is far in the future: it moves
the watermark, closing every window, and is itself filtered out after the
watermark node (a filter on the event-time column stays above it).

Sinks are idempotent: a micro-batch replayed after a failure overwrites the
folder of its own batch id, so a restart from the checkpoint adds no duplicates.
Readers take one row per window, space and zone, the newest, so a replay from the
start after the checkpoint was lost adds none either.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from deskpulse.operators.decode import decode_messages
from deskpulse.operators.occupancy import occupancy_sliding
from deskpulse.sources import schemas
from deskpulse.sources.files import is_folder, list_partition_values, path_exists

LATENESS = "10 seconds"
END_OF_INPUT_TS = "9999-12-31T00:00:00Z"
END_OF_INPUT_EVENT = "end_of_input"


def replay_lateness(messages: DataFrame) -> str:
    """The watermark delay with which a replay of landed topic files drops no event.

    ``messages`` is a batch read of the files. A stream reads them by modification time, in any
    number of micro-batches, so an event can be behind by as much as its file's earliest event is
    behind the latest one of all files up to it. Files landed at the same time come in any order.
    """
    landed = messages.withColumn("landed", F.col("_metadata.file_modification_time"))
    seconds = F.unix_seconds("ts")
    events = decode_messages(landed).where(F.col("reject_reason").isNull() & (F.col("ts") < F.lit(END_OF_INPUT_TS).cast("timestamp")))
    files = events.groupBy("landed").agg(F.min(seconds).alias("first"), F.max(seconds).alias("last"))
    latest = F.max("last").over(Window.orderBy("landed"))
    behind = files.select((latest - F.col("first")).alias("behind")).agg(F.max("behind")).first()[0]
    return f"{LATENESS} {behind or 0} seconds"


def read_topic(spark: SparkSession, fmt: str, options: dict, path: str | None = None) -> DataFrame:
    """The event topic as a stream of ``EVENT_MESSAGE`` rows.

    ``fmt="kafka"`` subscribes with the given options (``startingOffsets``:
    ``latest`` for live use, ``earliest`` for replays) and maps Kafka's columns;
    file formats (``parquet``, ``json``) stream new files from ``path`` with the
    declared schema, e.g. landed topic segments.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(
            F.col("partition").cast("int").alias("topic_partition"),
            F.col("offset").cast("long").alias("msg_offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("payload"),
            F.col("timestamp").alias("broker_ts"),
        )
    return reader.schema(schemas.EVENT_MESSAGE).load(path)


def end_of_input_marker(spark: SparkSession) -> DataFrame:
    """The one-row marker message that closes every open window of a finite replay.

    Its location and client fields are filled, so filters that Spark pushes
    below the watermark node (such as "space and zone are not NULL") keep it
    and it still moves the watermark; the event-time filter after the
    watermark removes it from every result.
    """
    payload = json.dumps({
        "client_id": END_OF_INPUT_EVENT, "event_type": END_OF_INPUT_EVENT, "space_id": END_OF_INPUT_EVENT,
        "workplace_id": END_OF_INPUT_EVENT, "zone": END_OF_INPUT_EVENT, "event_ts": END_OF_INPUT_TS,
    })
    return spark.createDataFrame(
        [(-1, -1, None, payload)], "topic_partition int, msg_offset long, msg_key string, payload string"
    ).withColumn("broker_ts", F.current_timestamp())


def decoded_stream(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Decoded events with event-time watermark; end-of-input markers advance it and are dropped.

    Messages that fail to decode are dropped and counted: each micro-batch's
    progress carries observed metrics ``decode`` with ``messages`` and ``rejected``.
    """
    observed = decode_messages(messages).observe(
        "decode",
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    decoded = observed.where(F.col("reject_reason").isNull())
    with_time = decoded.withWatermark("ts", lateness)
    return with_time.where(F.col("ts") < F.lit(END_OF_INPUT_TS).cast("timestamp"))


def occupancy_windows(messages: DataFrame, size: str = "5 minutes", slide: str = "1 minute",
                      lateness: str = LATENESS) -> DataFrame:
    """Occupancy per window, space and zone from a (streaming) message DataFrame."""
    return occupancy_sliding(decoded_stream(messages, lateness), size, slide)


def _batch_folder_writer(sink_path: str):
    """Writes each micro-batch to a folder of its own, inside that of its query.

    A repeated micro-batch overwrites its folder. A query with a new checkpoint gets a new folder,
    numbered behind the others, so what it writes wins over what earlier ones left.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
        runs = list_partition_values(spark, sink_path, "run")
        run = next((r for r in runs if r.endswith(query)), f"{len(runs):06d}-{query}")
        batch.write.mode("overwrite").parquet(f"{sink_path}/run={run}/batch_id={batch_id}")
    return write


def start_append(windows: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append each closed window once to a Parquet sink folder, one subfolder per batch id."""
    writer = windows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_batch_folder_writer(sink_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """One row per window, space and zone: the one that the newest query's latest micro-batch wrote."""
    if not path_exists(spark, sink_path):
        return spark.createDataFrame([], schemas.OCCUPANCY)
    stored = StructType([*schemas.OCCUPANCY.fields, StructField("run", StringType()), StructField("batch_id", LongType())])
    columns = schemas.OCCUPANCY.fieldNames()
    newest = spark.read.schema(stored).parquet(sink_path).groupBy("window_start", "space_id", "zone").agg(
        F.max_by(F.struct(*columns), F.struct("run", "batch_id")).alias("row")
    )
    return newest.select(*[f"row.{c}" for c in columns])


def run_replay(
    spark: SparkSession,
    build: callable,
    source_dir: str,
    source_glob: str,
    control_dir: str,
    checkpoint: str,
    start: callable,
    files_per_batch: int = 1000,
) -> None:
    """Replay a finite topic through a streaming query and close it with the end marker.

    The topic is ``source_glob`` in ``source_dir``, a file or a folder of files.

    ``build(messages, lateness=...)`` turns the message stream into the output stream;
    ``start(stream, checkpoint)`` starts it with ``availableNow``. A topic of several
    micro-batches is read once before, to find the lateness that drops nothing. The marker
    is landed in the control folder only after the topic is drained, however
    many micro-batches that takes: its event time would make every later batch
    late. A second run from the same checkpoint then reads the marker and emits
    the windows still open. A restart after that finds nothing new and emits nothing.
    """
    marker = end_of_input_marker(spark).coalesce(1)
    if not path_exists(spark, control_dir):
        marker.limit(0).write.parquet(control_dir)
    options = {"maxFilesPerTrigger": files_per_batch}
    topic = f"{source_dir}/{source_glob}"
    in_folder = is_folder(spark, topic)
    if in_folder:
        data = read_topic(spark, "parquet", options, topic)
    else:
        data = read_topic(spark, "parquet", options | {"pathGlobFilter": source_glob}, source_dir)
    control = read_topic(spark, "parquet", {}, control_dir)
    messages = data.unionByName(control)
    if spark.read.schema(schemas.EVENT_MESSAGE).parquet(control_dir).isEmpty():
        lateness = LATENESS
        if in_folder:
            landed = spark.read.schema(schemas.EVENT_MESSAGE).parquet(topic)
            if len(landed.inputFiles()) > files_per_batch:
                lateness = replay_lateness(landed)
        start(build(messages, lateness=lateness), checkpoint).awaitTermination()
        marker.write.mode("append").parquet(control_dir)
    # Only the marker is left to read; with a long delay it might not close the last windows.
    start(build(messages, lateness=LATENESS), checkpoint).awaitTermination()


# --- upsert sink (update mode) --------------------------------------------------------------

def start_upsert(windows: DataFrame, table_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the current counts of the windows that each micro-batch changed (update mode).

    A micro-batch writes only its own rows, to the folder of its batch id; a replayed one
    overwrites that folder. ``read_sink`` lets the newest row of a window win.
    """
    writer = (
        windows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_folder_writer(table_root))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- streaming deduplication ----------------------------------------------------------------

def deduplicate_stream(messages: DataFrame, keep_for: str = "10 minutes") -> DataFrame:
    """Decoded events with producer retries removed on a stream: identical payloads within
    ``keep_for`` of event time are one event; state is kept at least that long."""
    decoded = decode_messages(messages).where(F.col("reject_reason").isNull())
    return decoded.withWatermark("ts", keep_for).dropDuplicatesWithinWatermark(["payload"])
