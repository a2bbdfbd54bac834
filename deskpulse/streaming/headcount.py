"""Streaming running headcount per space and zone, restarting at midnight UTC.

Spark's streaming aggregations have no running sum across micro-batches, so
this is a custom stateful operator (``applyInPandasWithState``) grouped by
(space_id, zone). Its state is small and bounded per zone: the current day,
the running total at the last finalized minute, and the per-minute deltas not
yet finalized. A minute is finalized once the watermark passes its end; then
its headcount is emitted once (append mode). An event-time timeout at the
next pending minute's end makes a zone without new data still emit when the
watermark moves (for a finite replay, the end-of-input marker moves it).

Events later than the watermark for a minute already emitted are dropped, as
for the occupancy windows; the batch job gives the complete answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from deskpulse.streaming.occupancy import decoded_stream

OUTPUT = StructType([
    StructField("space_id", StringType()), StructField("zone", StringType()),
    StructField("minute", TimestampType()), StructField("headcount", LongType()),
])
STATE = StructType([
    StructField("day", LongType()),            # day number of the running total
    StructField("total", LongType()),          # running total at the last finalized minute
    StructField("minutes", ArrayType(LongType())),  # pending minute starts, epoch seconds
    StructField("deltas", ArrayType(LongType())),   # their net people
])
_MINUTE = 60
_DAY = 86_400


def _advance(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    space_id, zone = key
    day, total, pending = -1, 0, {}
    if state.exists:
        day, total, minutes, deltas = state.get
        pending = dict(zip(minutes, deltas))
    for pdf in batches:
        secs = (pdf["ts"].astype("int64") // 10**9 // _MINUTE) * _MINUTE
        for minute, delta in pdf.assign(m=secs).groupby("m")["people_delta"].sum().items():
            pending[int(minute)] = pending.get(int(minute), 0) + int(delta)
    watermark = state.getCurrentWatermarkMs() // 1000
    ready = sorted(m for m in pending if m + _MINUTE <= watermark)
    rows = []
    for m in ready:
        if m // _DAY != day:
            day, total = m // _DAY, 0
        total += pending.pop(m)
        rows.append((space_id, zone, pd.Timestamp(m, unit="s"), total))
    if pending:
        state.update((day, total, sorted(pending), [pending[m] for m in sorted(pending)]))
        state.setTimeoutTimestamp((min(pending) + _MINUTE) * 1000)
    elif state.hasTimedOut or not rows:
        state.remove()
    else:
        state.update((day, total, [], []))
        state.setTimeoutTimestamp((ready[-1] // _DAY + 1) * _DAY * 1000)
    if rows:
        yield pd.DataFrame(rows, columns=["space_id", "zone", "minute", "headcount"])


def running_headcount_stream(messages: DataFrame, lateness: str = "10 seconds") -> DataFrame:
    """Per (space, zone, minute with events): net headcount since midnight UTC, as a stream.

    ``messages`` is a streaming DataFrame of topic messages; decoding and the
    event-time watermark are those of the occupancy stream.
    """
    events = decoded_stream(messages, lateness).where(F.col("space_id").isNotNull() & F.col("zone").isNotNull())
    return events.select("space_id", "zone", "ts", F.col("people_delta").cast("long")).groupBy(
        "space_id", "zone"
    ).applyInPandasWithState(_advance, OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
