"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import islice
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskpulse.llm.common import in_small_batches, numbered, release_memory, stored_in_order

CAPACITY = 2048
#: The id behind each document.
END = 0
#: Lengths over this share of a sequence are placed by the linear program, shorter ones fill the gaps.
LARGE = 1 / 8
GROUPS = 64
ROUNDS = 200
_RATE = 8.0
_CACHED_WORDS = 300_000
#: The words that a Python process goes on with when these are full, and between tasks: those it met first, so mostly frequent ones.
_KEPT_WORDS = 30_000


class _Letters(dict[int, str]):
    """Letters as the tokenizer's model gets them, found out as they occur; a NUL for those it sees otherwise."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normal = self.tokenizer.normalizer.normalize_str(chr(code))
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        self[code] = parts[0][0] if len(parts) == 1 else "\0"
        return self[code]


class _Words(dict[str, bytes]):
    """The ids of words, as 4-byte little-endian numbers, found out as they occur."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.letters = _Letters(tokenizer)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        # Letters and the marks behind them never share a token. A word of letters alone needs only the model.
        letters = word.rstrip(",.")
        plain = ""
        if letters.isalpha() and is_normalized("NFC", letters):
            plain = letters.translate(self.letters)
        if not plain or "\0" in plain:
            ids = self.whole(word)
        else:
            ids = b"".join(token.id.to_bytes(4, "little") for token in self.model.tokenize(plain))
            if len(letters) < len(word):
                ids += self[word[len(letters) :]]
        self[word] = ids
        return ids


class WordTokenizer:
    """The ids of texts as 4-byte little-endian numbers, with the ids of earlier words at hand."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
        self.tokenizer = Tokenizer.from_file(path)
        self.words = _Words(self.tokenizer)
        # Whether it drops white space and sees each word by itself; any other encodes whole texts.
        whole, sample = self.words.whole, ["Naïve,", "words...", "it's", "x"]
        self.by_word = whole(" \n") == b"" and whole("  \n ".join(sample)) == b"".join(map(whole, sample))
        self.by_word = self.by_word and all(self.words[w] == whole(w) for w in sample)

    def encode(self, text: str) -> bytes:
        """The ids of a text."""
        if not self.by_word:
            return self.words.whole(text)
        if len(self.words) > _CACHED_WORDS:
            self.trim()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


    def trim(self) -> None:
        """Forget most words."""
        kept = list(islice(self.words.items(), _KEPT_WORDS))
        self.words.clear()
        self.words.update(kept)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer at ``path``, read once per Python process."""
    return WordTokenizer(path)


def pieces_column(text: Column, path: str, capacity: int = CAPACITY) -> Column:
    """The pieces of each text: an array of piece, start, length and ids_crc32.

    A document is its ids and ``END``; a null text is empty. It is cut only if it is longer than a sequence.
    """

    def cut(tokenizer: WordTokenizer, text: str | None) -> list[dict[str, int]]:
        ids = tokenizer.encode(text or "") + END.to_bytes(4, "little")
        parts = (ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity))
        return [
            {"piece": i, "start": i * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
            for i, part in enumerate(parts)
        ]

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(path)
        for texts in batches:
            yield pd.Series([cut(tokenizer, text) for text in texts])
        tokenizer.trim()
        release_memory()

    return pieces(text)


def _best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How often each of ``sizes`` is in the most valuable sequence: an unbounded knapsack."""
    best = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = best[np.maximum(room - sizes, 0)] + np.where(sizes <= room, values, -np.inf)
        at = int(fits.argmax())
        if fits[at] > best[room - 1]:
            best[room], chosen[room] = fits[at], at
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= int(sizes[chosen[room]])
    return pattern


def solve_configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """Roughly how many sequences of each pattern hold ``counts`` pieces of ``sizes``: the configuration program.

    Each round prices the sizes by multiplicative weights, which fall the better a size is covered
    already, and adds the pattern that is worth most. Returns patterns with their, fractional, number.
    """
    covered = np.zeros(len(sizes))
    found: Counter[tuple[int, ...]] = Counter()
    for _ in range(rounds):
        share = covered / counts
        mean = share.mean()
        prices = sizes * np.exp(-_RATE * (share / mean - 1)) if mean else sizes.astype(float)
        pattern = _best_pattern(sizes, prices, capacity)
        found[tuple(map(int, pattern))] += 1
        covered += pattern
    scale = counts.sum() / covered.sum()
    return {pattern: times * scale for pattern, times in found.items()}


class _Sequences:
    """Sequences being filled, alike ones together: how much room, how many, and the lengths in them."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.rooms: list[int] = []
        self.alike: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def add(self, count: int, lengths: tuple[int, ...]) -> None:
        room = self.capacity - sum(lengths)
        if room not in self.alike:
            insort(self.rooms, room)
        self.alike.setdefault(room, []).append((count, lengths))

    def best_fit(self, length: int, count: int) -> None:
        """Put ``count`` pieces where they leave least room, and the rest into new sequences."""
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                each = min(count, self.capacity // length)
                self.add(count // each, (length,) * each)
                count %= each
                continue
            room = self.rooms[at]
            alike, lengths = self.alike[room].pop()
            if not self.alike[room]:
                del self.alike[room], self.rooms[at]
            each = min(room // length, max(1, count // alike))
            taken = min(alike, count // each)
            self.add(taken, lengths + (length,) * each)
            if taken < alike:
                self.add(alike - taken, lengths)
            count -= taken * each


def plan_sequences(histogram: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """How to fill sequences with all pieces of ``histogram`` (length to count): (how many, lengths in order).

    Long pieces are sorted into groups of about equal number, and the configuration program is solved
    for the groups as if all their pieces were as long as the longest. Rounded down, it fills most
    sequences; what is left, and the short pieces, goes by best fit, longest first. The size of the
    plan depends on the number of different lengths, not on that of the documents.
    """
    left = {length: count for length, count in sorted(histogram.items(), reverse=True) if count}
    sequences = _Sequences(capacity)
    large = [x for x in left if capacity * LARGE < x < capacity]
    if large:
        counts = np.array([left[x] for x in large])
        group_of = np.minimum((np.cumsum(counts) - counts) * GROUPS // counts.sum(), GROUPS - 1)
        groups = [[x for x, g in zip(large, group_of, strict=True) if g == k] for k in np.unique(group_of)]
        sizes = np.array([max(g) for g in groups])
        totals = np.array([sum(left[x] for x in g) for g in groups])
        patterns = solve_configurations(sizes, totals, capacity)
        for pattern, times in sorted(patterns.items(), key=lambda p: -p[1]):
            slots = [k for k, often in enumerate(pattern) for _ in range(often)]
            wanted = int(times)
            while wanted:
                # The longest piece left of each group, but in the last place what fits best; as many
                # alike sequences as there are such pieces.
                lengths = [next((x for x in groups[k] if left[x]), 0) for k in slots[:-1]]
                room = capacity - sum(lengths)
                lengths.append(next((x for x in large if x <= room and left[x] > lengths.count(x)), 0))
                if not all(lengths):
                    break
                alike = min(wanted, *(left[x] // often for x, often in Counter(lengths).items()))
                if not alike:  # one piece of a length is left for several places
                    break
                sequences.add(alike, tuple(lengths))
                for x in lengths:
                    left[x] -= alike
                wanted -= alike
    for length, count in left.items():
        sequences.best_fit(length, count)
    return [alike for group in sequences.alike.values() for alike in group]


class Placement:
    """Where the n-th piece of each length goes, for pieces of all lengths."""

    def __init__(self, plan: Sequence[tuple[int, tuple[int, ...]]]) -> None:
        rows, used, sequence = [], Counter(), 0
        for count, lengths in plan:
            offset = 0
            for length in lengths:
                rows.append((length, used[length], sequence, offset))
                used[length] += count
                offset += length
            sequence += count
        rows.sort()
        self.lengths, self.first, self.sequence, self.offset = np.array(rows, np.int64).reshape(-1, 4).T
        # Lengths and places among them in one number, for one binary search.
        self.keys = (self.lengths << 48) + self.first

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> pd.DataFrame:
        at = np.searchsorted(self.keys, (lengths << 48) + numbers, side="right") - 1
        return pd.DataFrame({"sequence_id": self.sequence[at] + numbers - self.first[at], "offset": self.offset[at]})


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) and where each goes in the sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. Every row is packed,
    repeated ones too. Only the counts per length go to the driver, at most ``capacity`` of them.
    """
    cut = in_small_batches(docs).select("doc_id", F.explode(pieces_column(F.col("text"), path, capacity)).alias("cut"))
    pieces = stored_in_order(cut.select("doc_id", "cut.*"), "token_pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placement = docs.sparkSession.sparkContext.broadcast(Placement(plan_sequences(histogram, capacity)))

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        return placement.value.find(lengths.to_numpy(np.int64), numbers.to_numpy(np.int64))

    placed = numbered(pieces, "length", "number").withColumn("place", place("length", "number"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
