"""Rank documents for query texts by BM25, in whole numbers: ranks never depend on the order of the work.

The documents' terms are indexed once. Each task then sorts the documents of a query by which of its
terms they hold, and scores these groups from the most promising one on, until no other can enter the
ranking. Only the best of each task are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.llm.common import in_small_batches, lower_ascii, stored, text_blocks

#: Letters, digits and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DEPTH = 10
#: About so many query terms are searched for in one pass over the documents; more take further passes.
PASS_TERMS = 200_000
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_BLOCK = 1 << 20


def term_counts(text: str | None, vocabulary: dict[bytes, int]) -> tuple[int, list[tuple[int, int]]]:
    """How many terms a text has, and the number and count of those in ``vocabulary``, in order."""
    words, counts = 0, Counter()
    for block in text_blocks(text or "", _BLOCK):
        found = block.encode("utf-8", "surrogatepass").translate(_SPACED).split()
        words += len(found)
        counts.update(map(vocabulary.get, found))
    counts.pop(None, None)
    return words, sorted(counts.items())


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, words (its number of terms), and which terms of ``vocabulary`` it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term_counts(text, known.value) for text in batch.column("text").to_pylist()]
            columns = {
                "doc_id": batch.column("doc_id"),
                "words": pa.array([words for words, _ in found], pa.int64()),
                "terms": pa.array([[term for term, _ in counts] for _, counts in found], pa.list_(pa.int32())),
                "counts": pa.array([[count for _, count in counts] for _, counts in found], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    plain = in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return plain.mapInArrow(index, "doc_id long, words long, terms array<int>, counts array<long>")


@dataclass(frozen=True)
class Query:
    """The numbers of a query's terms, ascending, and what each is worth."""

    item: int
    terms: np.ndarray
    weights: np.ndarray


class _Postings:
    """One batch of the index, also in order of terms."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: int, documents: int, words: int) -> None:
        ids = batch.column("doc_id")
        self.missing = np.asarray(ids.is_null())
        self.ids = np.asarray(ids.fill_null(0))
        terms = batch.column("terms")
        self.size = vocabulary
        self.of = np.repeat(np.arange(len(ids)), np.diff(np.asarray(terms.offsets)))
        flat = np.asarray(terms.flatten()).astype(np.int64)
        self.counts = np.asarray(batch.column("counts").flatten())
        self.keys = self.of * vocabulary + flat
        # A long document's terms count less: 100 for one of mean length, 10 at least.
        self.damping = 10 + 90 * np.asarray(batch.column("words")) * documents // max(words, 1)
        order = np.argsort(flat, kind="stable")
        self.holders = self.of[order]
        self.bounds = np.searchsorted(flat[order], np.arange(vocabulary + 1))
        self.most = np.zeros(vocabulary, np.int64)
        held = self.bounds[1:] > self.bounds[:-1]
        if held.any():
            self.most[held] = np.maximum.reduceat(self.counts[order], self.bounds[:-1][held])

    def scores(self, rows: np.ndarray, query: Query) -> np.ndarray:
        """The exact scores of some documents."""
        wanted = rows[:, None] * self.size + query.terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        counts = np.where(self.keys[at] == wanted, self.counts[at], 0)
        return _worth(counts, self.damping[rows, None], query.weights)


def _worth(counts: np.ndarray, damping: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (weights * (1_000_000_000 * counts // (1000 * counts + 8 * damping))).sum(axis=1)


def _masks(postings: _Postings, terms: np.ndarray) -> np.ndarray:
    """Which of ``terms`` each document holds: a bitmap of 64 terms per column."""
    masks = np.zeros((len(postings.ids), -(-len(terms) // 64)), np.uint64)
    for bit, term in enumerate(terms):
        masks[postings.holders[postings.bounds[term] : postings.bounds[term + 1]], bit // 64] |= np.uint64(1 << bit % 64)
    return masks


def _improve(best: list[tuple[int, bool, int]], postings: _Postings, query: Query, depth: int) -> list[tuple[int, bool, int]]:
    """``best`` (negative score, whether the id is missing, id; in order) after a batch of documents."""
    masks = _masks(postings, query.terms)
    rows = masks.any(axis=1).nonzero()[0]
    if not len(rows):
        return best
    rows = rows[np.lexsort(masks[rows].T)]
    masks = masks[rows]
    first = np.r_[True, (masks[1:] != masks[:-1]).any(axis=1)].nonzero()[0]
    stop = np.r_[first[1:], len(rows)]
    bits = np.arange(len(query.terms))
    held = (masks[first][:, bits // 64] >> (bits % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64)
    # No document of a group scores higher than one with its lightest damping and the highest counts.
    lightest = np.minimum.reduceat(postings.damping[rows], first)
    highest = _worth(held * postings.most[query.terms], lightest[:, None], query.weights)
    falling = np.argsort(-highest, kind="stable")
    at, step = 0, 4
    while at < len(falling) and highest[falling[at]] >= (-best[-1][0] if len(best) == depth else 1):
        chosen = np.concatenate([rows[first[g] : stop[g]] for g in falling[at : at + step]])
        scores = postings.scores(chosen, query)
        order = np.lexsort((postings.ids[chosen], postings.missing[chosen], -scores))[:depth]
        found = zip((-scores[order]).tolist(), postings.missing[chosen[order]].tolist(), postings.ids[chosen[order]].tolist(), strict=True)
        best = sorted([*best, *(f for f in found if f[0] < 0)])[:depth]
        at, step = at + step, step * 2
    return best


def _search(docs: DataFrame, rows: list[tuple[int, list[str]]], depth: int) -> DataFrame:
    """The best documents of each task for some queries (item and its terms): item, doc_id and score."""
    spark = docs.sparkSession
    vocabulary = {term.encode(): i for i, term in enumerate(sorted({t for _, terms in rows for t in terms}))}
    index = stored(index_documents(docs, vocabulary), "search_index")
    total = index.where("words > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.floor(1000 * np.log((2 * total["documents"] + 2) / (2 * holding + 1))).astype(np.int64)
    numbers = [(item, np.array(sorted(vocabulary[t.encode()] for t in terms), np.int64)) for item, terms in rows]
    queries = spark.sparkContext.broadcast([Query(item, terms, weights[terms]) for item, terms in numbers])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query.item: [] for query in queries.value}
        for batch in batches:
            postings = _Postings(batch, len(weights), total["documents"], total["words"])
            for query in queries.value:
                best[query.item] = _improve(best[query.item], postings, query, depth)
        found = [(item, None if missing else i, -score) for item, ranked in best.items() for score, missing, i in ranked]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return index.mapInArrow(search, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The ``depth`` best documents of ``docs`` (doc_id, text) for each item of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Equal scores rank by doc_id, rows without one last;
    repeated rows each have a rank. Texts without terms, null ones too, are never found, and an item
    without terms finds nothing. The terms of rows that share an item_id are searched for together.
    Memory depends on the queries of a pass and on the size of a batch, not on the number of documents.
    """
    terms = F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(TERM), 0)).alias("term")
    queries = items.select("item_id", terms).distinct().groupBy("item_id").agg(F.collect_list("term").alias("terms"))
    queries = stored(queries.withColumn("item", F.monotonically_increasing_id()), "search_queries")
    size = queries.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    passes = size // PASS_TERMS + 1
    turn = F.pmod(F.xxhash64("item"), F.lit(passes))
    found = [_search(docs, queries.where(turn == i).select("item", "terms").collect(), depth) for i in range(passes)]
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= depth)
    return ranked.join(queries.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
