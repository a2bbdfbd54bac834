"""Fill training sequences with related documents, found by BM25 over their tokens.

Documents that share rare tokens are brought together and split into shards, each with an inverted index of
its own. A sequence starts with one document; its nearest unused neighbours in the shard fill it up.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskpulse.llm.common import in_small_batches, release_memory, stored

CAPACITY = 2048
#: The id behind each document.
END = 1
#: Documents with an index of their own. More give nearer neighbours and take longer.
SHARD = 2048
SATURATION, LENGTH_SHARE = 1.2, 0.75
_CACHED_WORDS = 600_000
#: Letters up to here are known to every version of Unicode that a tokenizer may use.
_OLD_LETTERS = "ɏ"
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
#: Letters with something else behind them that is as old.
_LETTERS_FIRST = re.compile(f"[{_LETTER}]+(?=[^{_LETTER}ɐ-\U0010ffff])")
#: The first line of a word, if the next one begins with a letter.
_LINE_END = re.compile(rf"([^\n]*[^\s])\n(?=[{_LETTER}])")


class _OddSpacing(Exception):
    """White space behind a space: the text can't be cut there."""


class _Words(dict[str, bytes]):
    """The ids of words with ``space``, a space or nothing, in front, found out as they occur.

    Letters share no token with what is behind them, nor does a line feed with the text around it. So a word
    is put together from its parts, most of which occur in other words too.
    """

    def __init__(self, tokenizer: Tokenizer, space: str) -> None:
        self.tokenizer, self.model, self.space = tokenizer, tokenizer.model, space
        # How the model writes bytes: printable ones of Latin-1 as they are, the others from U+0100 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: 256 + i for i, b in enumerate(others)}
        self.front = space.translate(self.letters)
        self.bare = _Words(tokenizer, "") if space else self
        self.packed = self.bare.packed if space else [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and (word.isascii() or max(word) <= _OLD_LETTERS):
            written = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            packed = self.packed
            ids = b"".join([packed[token.id] for token in self.model.tokenize(self.front + written)])
        elif self.space and (not word or word[0].isspace()):
            raise _OddSpacing
        elif "\n" in word and (line := _LINE_END.match(word)):
            ids = self[line[1]] + self.bare["\n"] + self.bare[word[line.end() :]]
        elif head := _LETTERS_FIRST.match(word):
            ids = self[head[0]] + self.bare[word[head.end() :]]
        else:
            ids = self.whole(self.space + word)
        self[word] = ids
        return ids


class ByteTokenizer:
    """The ids of texts by a byte-level tokenizer, which sees each word and the space before it by themselves."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
        tokenizer = Tokenizer.from_file(path)
        self.size = tokenizer.get_vocab_size()
        self.words = _Words(tokenizer, " ")
        sample = "Naïve words, it's x... I'LL 12 %"
        if self.encode(sample) != self.words.whole(sample):
            raise ValueError(f"{path} is not a byte-level tokenizer that cuts texts before spaces")

    def encode(self, text: str) -> bytes:
        """The ids as 4-byte little-endian numbers."""
        if len(self.words) + len(self.words.bare) > _CACHED_WORDS:
            self.forget()
        first, *others = text.split(" ")
        try:
            return self.words.bare[first] + b"".join(map(self.words.__getitem__, others))
        except _OddSpacing:
            return self.words.whole(text)

    def forget(self) -> None:
        """Drop the words met so far."""
        self.words.clear()
        self.words.bare.clear()


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer at ``path``, read once per Python process."""
    return ByteTokenizer(path)


def tokenized(docs: DataFrame, path: str, stored_as: str, capacity: int = CAPACITY) -> DataFrame:
    """Per document: doc_id, doc_tokens, filled (the checksum of each sequence that it fills alone) and rest (the other ids)."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, width = load_tokenizer(path), 4 * capacity
        for batch in batches:
            tokens, filled, rest = [], [], []
            for text in batch.column("text"):
                ids = tokenizer.encode(text.as_py() or "") + END.to_bytes(4, "little")
                whole = len(ids) // width * width
                tokens.append(len(ids) // 4)
                filled.append([zlib.crc32(ids[i : i + width]) for i in range(0, whole, width)])
                rest.append(np.frombuffer(ids, "<u4", offset=whole).astype(stored_as).tobytes())
            columns = [batch.column("doc_id"), pa.array(tokens, pa.int64()), pa.array(filled, pa.list_(pa.int64())), pa.array(rest, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc_tokens", "filled", "rest"])
        tokenizer.forget()
        release_memory()

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    plain = in_small_batches(docs).select("doc_id", "text")
    return plain.mapInArrow(tokenize, f"doc_id {doc_id}, doc_tokens long, filled array<long>, rest binary")


def _distinct(rests: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the ids of some documents: (document, token, how often), each pair once and in order."""
    documents = np.repeat(np.arange(len(rests)), [len(ids) for ids in rests])
    ids = np.concatenate(rests).astype(np.int64) if len(rests) else np.empty(0, np.int64)
    pairs, counts = np.unique(documents << 32 | ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def token_rarity(rests: DataFrame, stored_as: str) -> np.ndarray:
    """The BM25 weight of every token id, from the number of all documents whose ``rest`` holds it.

    As long as the tokenizer's vocabulary, whatever the number of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(_distinct([np.frombuffer(ids, stored_as) for ids in batch.column("rest").to_pylist()])[1])
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        held = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["token", "documents"])

    rows = rests.select("rest").mapInArrow(count, "token long, documents long").groupBy("token").agg(F.sum("documents")).collect()
    held = np.zeros(max((token for token, _ in rows), default=0) + 1, np.int64)
    for token, documents in rows:
        held[token] = documents
    return np.log1p((rests.count() - held + 0.5) / (held + 0.5))


def topic_column(rest: Column, rarity: np.ndarray, stored_as: str) -> Column:
    """A number that documents share the likelier, the more of their rare tokens they share: a weighted minimum hash."""
    random = np.random.default_rng(0)
    orders = [np.argsort(random.exponential(size=len(rarity)) / np.maximum(rarity, 1e-9), kind="stable") for _ in range(2)]
    places = [np.argsort(order) for order in orders]

    @F.pandas_udf("long")
    def topics(rests: pd.Series) -> pd.Series:
        ids = [np.frombuffer(ids, stored_as) for ids in rests]
        starts = np.cumsum([0, *map(len, ids[:-1])])
        tokens = np.concatenate(ids)
        first, second = (order[np.minimum.reduceat(place[tokens], starts)] for order, place in zip(orders, places, strict=True))
        return pd.Series(first << 31 | second)

    return topics(rest)


class InvertedIndex:
    """Which documents of a shard hold each token, and what it is worth there."""

    def __init__(self, rests: Sequence[np.ndarray], rarity: np.ndarray, mean_length: float) -> None:
        document, token, count = _distinct(rests)
        length = np.array([len(ids) for ids in rests])
        damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length / mean_length)
        worth = rarity[token] * count * (SATURATION + 1) / (count + damping[document])
        order = np.argsort(token, kind="stable")
        self.size = len(rests)
        self.documents, self.worth = document[order], worth[order]
        self.bounds = np.searchsorted(token[order], np.arange(len(rarity) + 1))
        # Tokens that many documents hold have a full row each, as rows are added faster than single entries.
        common = np.flatnonzero(np.diff(self.bounds) > self.size // 4)
        self.row = np.full(len(rarity), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.size), np.float32)
        in_row = self.row[token] >= 0
        self.rows[self.row[token[in_row]], document[in_row]] = worth[in_row]
        self.terms = np.split(token, np.searchsorted(document, np.arange(1, len(rests))))

    def scores(self, document: int) -> np.ndarray:
        """How well each document of the shard matches one of them."""
        terms = self.terms[document]
        rows = self.row[terms]
        common, terms = self.rows[rows[rows >= 0]].sum(axis=0), terms[rows < 0]
        first, number = self.bounds[terms], self.bounds[terms + 1] - self.bounds[terms]
        at = np.arange(number.sum()) + np.repeat(first - np.cumsum(number) + number, number)
        return common + np.bincount(self.documents[at], self.worth[at], self.size)


class _Filler:
    """Fills one sequence after another, across shards."""

    def __init__(self, capacity: int, first: int) -> None:
        self.capacity, self.sequence, self.used = capacity, first, 0

    def _place(self, ids: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """The pieces of a document: start, length, checksum, sequence and offset."""
        start = 0
        while start < len(ids):
            if self.used == self.capacity:
                self.sequence, self.used = self.sequence + 1, 0
            part = ids[start : start + self.capacity - self.used]
            yield start, len(part), zlib.crc32(part.astype("<u4").tobytes()), self.sequence, self.used
            self.used += len(part)
            start += len(part)

    def fill(self, rests: Sequence[np.ndarray], index: InvertedIndex) -> Iterator[tuple[int, int, int, int, int, int]]:
        """The pieces of every document of a shard, with its number in front."""
        unused = np.ones(len(rests), bool)
        scores = None  # how near each document is to the seed of this sequence, if it has one
        for _ in rests:
            chosen = int(unused.argmax() if scores is None else scores.argmax())
            unused[chosen] = False
            before = self.sequence
            for piece in self._place(rests[chosen]):
                yield chosen, *piece
            if self.used == self.capacity:
                scores = None
            elif scores is None or self.sequence != before:
                # What begins a sequence, often the end of a cut document, is the seed for the rest of it.
                scores = np.where(unused, index.scores(chosen), -1)
            else:
                scores[chosen] = -1


def pack_related_documents(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) and where each goes, related documents in one sequence.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset. A document is its ids and
    ``END``; a null text is empty. Sequences that a document fills alone hold nothing else. A neighbour that
    is too long for the room left is cut, and what remains of it is the seed of the next sequence; so only the
    last sequence of a task can be short. Every row is packed, repeated ones too. ``path`` names a byte-level
    tokenizer.
    """
    stored_as = "<u2" if load_tokenizer(path).size <= 1 << 16 else "<u4"
    tokens = stored(tokenized(docs, path, stored_as, capacity), "retrieval_tokens")
    alone = tokens.select("doc_id", "doc_tokens", F.posexplode("filled").alias("at", "ids_crc32")).select(
        "doc_id",
        (F.col("at") * F.lit(capacity).cast("long")).alias("start"),
        F.lit(capacity).cast("long").alias("length"),
        "ids_crc32",
        "doc_tokens",
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    names = alone.columns
    rests = tokens.where(F.octet_length("rest") > 0).drop("filled")
    rarity = token_rarity(rests, stored_as)
    mean_length = (rests.agg(F.avg(F.octet_length("rest"))).first()[0] or 1) / np.dtype(stored_as).itemsize
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def fill(filler: _Filler, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        shard = pa.Table.from_batches(batches)
        ids = [np.frombuffer(rest, stored_as) for rest in shard.column("rest").to_pylist()]
        pieces = filler.fill(ids, InvertedIndex(ids, shared.value, mean_length))
        document, start, length, checksum, sequence, offset = np.array(list(pieces), np.int64).T
        tokens = np.asarray(shard.column("doc_tokens"))[document]
        doc_id = shard.column("doc_id").combine_chunks().take(pa.array(document))
        columns = [start + tokens // capacity * capacity, length, checksum, tokens, sequence, offset]
        return pa.RecordBatch.from_arrays([doc_id, *map(pa.array, columns)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler, waiting = _Filler(capacity, TaskContext.get().partitionId() << 33), []
        for batch in batches:
            for i in range(0, len(batch), SHARD):
                waiting.append(batch.slice(i, SHARD))
                if sum(map(len, waiting)) >= SHARD:
                    yield fill(filler, waiting)
                    waiting = []
        if waiting:
            yield fill(filler, waiting)
        waiting.clear()
        release_memory()

    topics = stored(rests.withColumn("topic", topic_column(F.col("rest"), rarity, stored_as)), "retrieval_topics")
    # The digest splits a topic of any size over several tasks.
    order = ["topic", F.xxhash64("doc_id", "rest")]
    near = topics.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "doc_tokens", "rest")
    return near.mapInArrow(pack, alone.schema).union(alone)
