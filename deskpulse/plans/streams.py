"""Streaming jobs run as finite replays of the event topic landed as Parquet.

Each job streams ``<root>/event_messages.parquet`` with a checkpoint in the
shared folder, closes its windows with the end-of-input marker, and returns
what the sink holds.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deskpulse.session import run_dir, prepare_session
from deskpulse.sources.files import is_folder
from deskpulse.streaming import corrections
from deskpulse.streaming import occupancy as so

TOPIC_GLOB = "event_messages.parquet"
#: Files of a topic folder that one micro-batch reads at most, oldest first.
FILES_PER_BATCH = 1000


def _replay(spark: SparkSession, root: str, job: str, build, start, files_per_batch: int) -> str:
    prepare_session(spark)
    base = run_dir(spark, job)
    sink = f"{base}/sink"
    so.run_replay(
        spark,
        build,
        source_dir=root,
        source_glob=TOPIC_GLOB,
        control_dir=f"{base}/control",
        checkpoint=f"{base}/checkpoint",
        start=lambda stream, ckpt: start(stream, sink, ckpt),
        files_per_batch=files_per_batch,
    )
    return sink


def occupancy_stream(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Sliding 5-minute/1-minute occupancy appended window by window to the serving sink."""
    sink = _replay(spark, root, "occupancy_stream", so.occupancy_windows, so.start_append, files_per_batch)
    return so.read_sink(spark, sink)


def occupancy_tumbling_stream(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Tumbling 5-minute occupancy (additive over time) appended to the sink."""
    sink = _replay(
        spark, root, "occupancy_tumbling",
        partial(so.occupancy_windows, size="5 minutes", slide="5 minutes"), so.start_append, files_per_batch,
    )
    return so.read_sink(spark, sink)


def occupancy_upsert_sink(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Sliding occupancy in update mode, upserted into the serving table by window key."""
    table = _replay(spark, root, "occupancy_upsert", so.occupancy_windows, so.start_upsert, files_per_batch)
    return so.read_sink(spark, table)


def occupancy_late_corrections(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Sliding occupancy with the events that came after their window had closed, kept apart as corrections.

    A replay takes all files of a topic folder in one micro-batch, so their order does not matter.
    """
    prepare_session(spark)
    base = run_dir(spark, "occupancy_corrections")
    sink, topic = sink or f"{base}/sink", f"{root}/{TOPIC_GLOB}"
    in_folder = is_folder(spark, topic)
    messages = so.read_topic(spark, "parquet", {} if in_folder else {"pathGlobFilter": TOPIC_GLOB}, topic if in_folder else root)
    corrections.start_corrected(messages, sink, checkpoint or f"{base}/checkpoint").awaitTermination()
    corrections.end_input(spark, sink)
    return corrections.corrected_occupancy(spark, sink)
