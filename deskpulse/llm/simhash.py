"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import in_small_batches, release_memory, stored, text_blocks, text_key
from deskpulse.llm.components import connected_components

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints link at this many differing bits or fewer. The index below is built for it: of the
#: two halves of two such fingerprints, one differs by at most one bit.
MAX_BITS = 2
#: Index entries with more fingerprints than this are not compared pair by pair; see ``fingerprint_links``.
CROWDED = 8
_BLOCK = 1 << 20


def _shingle_hashes(text: str, length: int) -> Iterator[np.ndarray]:
    """XXH64 of each word shingle of a text, in blocks of bounded size."""
    carried: list[bytes] = []
    some = False
    for block in text_blocks(text, _BLOCK):
        words = carried + block.encode("utf-8", "surrogatepass").lower().split()
        if len(words) >= length:
            some = True
            shingles = map(b" ".join, zip(*(words[i:] for i in range(length)), strict=False))
            count = len(words) - length + 1
            yield np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
        carried = words[max(0, len(words) - length + 1) :]
    if carried and not some:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), SEED)], np.uint64)


def fingerprint(text: str | None, length: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, unsigned: a bit is 1 if it is set in over half the shingle hashes.

    A-Z count as lower case, words are cut at ASCII white space, and repeated shingles count again.
    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    ones, count = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text or "", length):
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
            count += len(part)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, length: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, length) for t in texts], np.uint64)
        release_memory()
        return pd.Series(found.view(np.int64))

    return fingerprints(text)


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _half_variants(prints: DataFrame) -> DataFrame:
    """The 64 index keys of each fingerprint: which half, which of its bits is ignored, and the other 31 bits."""
    return prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("ignored")).selectExpr(
        "print",
        "(shiftright(print, if(ignored < 32, 0, 32)) & 4294967295L & ~shiftleft(1L, ignored % 32))"
        " | shiftleft(cast(ignored as bigint), 32) as key",
    )


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join every pair of fingerprints with ``MAX_BITS`` or fewer differing bits.

    ``prints`` has distinct longs in column print. Each half of a fingerprint is indexed under 32
    variants, each of which ignores one bit. Linked fingerprints meet under one of them, because
    two differing bits cannot put more than one into both halves; those that meet are verified.

    Of entries with up to ``CROWDED`` fingerprints every pair is compared. Fingerprints of fuller
    entries are indexed again, exactly: under the 65 fingerprints that differ from them in one bit
    or none. Two meet there if and only if they differ in two bits or fewer, and an entry has at
    most 65, so each is linked to the smallest one. No pair is left without a path of links.
    """
    # Nearly all keys are different, so adding up before the shuffle would only make its rows wider.
    variants = _half_variants(prints).repartition("key")
    entries = stored(
        variants.groupBy("key").agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b")).where("n > 1"),
        "simhash_entries",
    )
    pairs = entries.where("n = 2").select("a", "b").where(_differing("a", "b") <= MAX_BITS)

    shared = variants.join(entries.where("n > 2").select("key", "n"), "key")
    few = shared.where(F.col("n") <= CROWDED).groupBy("key").agg(F.collect_list("print").alias("prints"))
    compared = (
        few.select("prints", F.explode("prints").alias("a"))
        .select("a", F.explode(F.filter("prints", lambda b: (b > F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= MAX_BITS))).alias("b"))
    )

    crowded = shared.where(F.col("n") > CROWDED).select("print").distinct()
    near = crowded.select("print", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("bit")).selectExpr(
        "print", "if(bit = 64, print, print ^ shiftleft(1L, bit % 64)) as key"
    )
    stars = (
        near.groupBy("key")
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select(F.array_min("prints").alias("a"), F.explode("prints").alias("b"))
        .where("a <> b")
    )
    return pairs.union(compared).union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """The group of each document: doc_id, text_key, print (the fingerprint), root and component_id.

    Documents whose fingerprints link, directly or through others, form a group. Each group has a
    root of its own; component_id is its smallest doc_id, or null if it has none, and groups can
    share it if ids repeat. Every input row gives a row. Texts without words have fingerprint 0 and
    are linked like any other.
    """
    marked = in_small_batches(docs).select("doc_id", text_key(F.col("text")).alias("text_key"), fingerprint_column(F.col("text"), length).alias("print"))
    marked = stored(marked, "simhash_documents")
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash_prints")
    links = fingerprint_links(prints.select("print"))
    # XXH64 of a long is a permutation, so each fingerprint keeps a node of its own.
    nodes = connected_components(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")))
    rooted = prints.withColumn("node", F.xxhash64("print")).join(nodes, "node", "left")
    rooted = stored(rooted.select("print", "first_id", F.coalesce("root", "node").alias("root")), "simhash_roots")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(rooted.join(smallest, "root").select("print", "root", "component_id"), "simhash_groups")
    return marked.join(groups, "print")


def drop_near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest doc_id.

    Of rows that repeat this id and its text one is kept. Rows without id are kept only in a group without ids.
    Texts are shuffled only if very many rows go, or for rows that repeat both id and text.
    """
    rows = near_duplicate_groups(docs, length).groupBy("root", "component_id", "doc_id", "text_key").count()
    rows = stored(rows, "simhash_rows")
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = rows.where(is_first).groupBy("root").agg(F.min("text_key").alias("_kept"))
    names = [F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")]
    stays = is_first & (F.col("text_key") == F.col("_kept"))
    chosen = rows.join(stored(kept, "simhash_kept"), "root").select(*names, "count", stays.alias("stays"))
    dropped = stored(chosen.where("not stays").select("_id", "_text"), "simhash_dropped")
    repeated = stored(chosen.where("stays and count > 1").select("_id", "_text"), "simhash_repeated")
    keyed = docs.withColumn("_key", text_key(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text"))
    left = keyed.join(dropped, same, "left_anti")
    if not repeated.isEmpty():
        once = left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_key"])
        left = left.join(repeated, same, "left_anti").union(once)
    return left.drop("_key")
