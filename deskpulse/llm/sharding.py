"""Assign records to weighted shards by rendezvous hashing, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import numbered, stored_in_order


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``: the highest -weight / ln(u), u a hash of key and shard in (0, 1).

    A shard's score for a key does not depend on the other shards. Adding a shard therefore moves
    only the keys that it wins, and each shard gets keys in proportion to its weight. Equal keys,
    nulls among them, go to one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    scores = []
    for shard, weight in enumerate(weights):
        # The upper 52 bits of the hash, moved to the middle of their step so that u is never 0 or 1.
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + 0.5) / float(1 << 52)
        scores.append(F.struct((-F.lit(float(weight)) / F.log(u)).alias("score"), F.lit(-shard).alias("shard")))
    return -F.array_max(F.array(*scores))["shard"]


def shard_records(
    docs: DataFrame, weights: Sequence[float], grown_weights: Sequence[float] | None = None
) -> DataFrame:
    """Each document's size, text checksum, shard and place in its shard.

    ``docs`` has doc_id and text; a null text counts as no bytes. ``grown_weights`` gives a second
    assignment, to show which records would move. Places (``slot``) run from 0 without gaps in each
    shard; repeated rows have places of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown_weights or weights).alias("grown_shard"),
    )
    return numbered(stored_in_order(placed, "record_shards"), "shard", "slot")
