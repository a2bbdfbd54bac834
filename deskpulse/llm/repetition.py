"""Find stretches of texts that repeat the same words back to back, and cut the repeats.

A run with period q holds every word again q words later. To find all, words are compared at every
multiple of every period, and where they agree, how far they do so in both directions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import in_small_batches

#: The least number of words in a run.
LEAST = 12
#: Texts are searched together until they have about this many words.
_WORDS = 200_000
#: Pairs of words that are compared at once.
_PAIRS = 1 << 20
#: Every distance modulo _CYCLE is that of two places in _COVER: a perfect difference set.
_CYCLE = 31
_COVER = (1, 5, 11, 24, 25, 27)


def _steps_to_cover() -> np.ndarray:
    """For two places modulo the cycle, the least step that takes both into the cover."""
    inside = np.isin(np.arange(_CYCLE), _COVER)
    steps = np.full((_CYCLE, _CYCLE), -1)
    at = np.arange(_CYCLE)
    for step in reversed(range(_CYCLE)):
        moved = inside[(at + step) % _CYCLE]
        steps[np.ix_(moved, moved)] = step
    return steps


_STEPS = _steps_to_cover()
_CLASS = np.full(_CYCLE, -1)
_CLASS[list(_COVER)] = np.arange(len(_COVER))


class CommonExtensions:
    """How many numbers agree from two places of a sequence on.

    Only the suffixes that start in the difference cover are sorted. Two places are compared number by
    number until both are in the cover; the rest is a minimum over the sorted suffixes between them.
    The last number of the sequence, all of which are positive, must occur once.
    """

    def __init__(self, numbers: np.ndarray) -> None:
        self.numbers = numbers
        samples = [np.arange(first, len(numbers), _CYCLE) for first in _COVER]
        self.first = np.cumsum([0, *map(len, samples)])[:-1]
        places = np.concatenate(samples)
        padded = np.r_[numbers, np.zeros(_CYCLE, numbers.dtype)].astype(">u4")
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, _CYCLE)[places])
        # Big-endian numbers sort as bytes like the sequence of numbers does.
        names = np.unique(blocks.view(f"S{4 * _CYCLE}").ravel(), return_inverse=True)[1].astype(np.int64)
        # Doubles the number of blocks that a name stands for until each names one suffix.
        levels = [names]
        while len(names) and names.max() + 1 < len(names):
            following = np.r_[names[1 << len(levels) - 1 :], np.zeros(min(len(names), 1 << len(levels) - 1), np.int64)]
            names = np.unique(names * len(names) + following[: len(names)], return_inverse=True)[1]
            levels.append(names)
        self.ranks = names
        order = np.argsort(names)
        a, b = order[:-1].copy(), order[1:].copy()
        agree = np.zeros(len(a), np.int64)
        for level in reversed(range(len(levels) - 1)):
            same = (levels[level][a] == levels[level][b]) * (1 << level)
            a, b, agree = a + same, b + same, agree + same
        agree = agree * _CYCLE + (blocks[a] != blocks[b]).argmax(axis=1)
        self.least = [agree]
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            last, width = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-width], last[width:]))
        self.least = np.array([np.pad(row, (0, len(agree) - len(row))) for row in self.least])

    def _between_samples(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = (self.ranks[self.first[_CLASS[x % _CYCLE]] + x // _CYCLE] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self.least[level, low], self.least[level, high - (1 << level)])

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How far the sequence agrees from ``a`` and from ``b`` on; the two must differ."""
        steps = _STEPS[a % _CYCLE, b % _CYCLE]
        found = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for step in range(_CYCLE):
            there = steps[going] == step
            sampled, going = going[there], going[~there]
            if len(sampled):
                found[sampled] = step + self._between_samples(a[sampled] + step, b[sampled] + step)
            found[going] = step
            going = going[self.numbers[a[going] + step] == self.numbers[b[going] + step]]
            if not len(going):
                break
        return found


def _harmonic_grid(starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of places and periods: every multiple of each period up to half of each text."""
    text = np.repeat(np.arange(len(starts)), lengths // 2)
    periods = np.arange(len(text)) - np.repeat(np.cumsum(lengths // 2) - lengths // 2, lengths // 2) + 1
    points = (lengths[text] - 1) // periods
    ends = np.cumsum(points)
    cuts = np.searchsorted(ends, np.arange(_PAIRS, ends[-1] if len(ends) else 0, _PAIRS))
    for block in np.split(np.arange(len(text)), cuts):
        number = points[block]
        period = np.repeat(periods[block], number)
        multiple = np.arange(len(period)) - np.repeat(np.cumsum(number) - number, number)
        yield np.repeat(starts[text[block]], number) + multiple * period, period


def find_runs(texts: Sequence[Sequence[bytes]], least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """All runs in some texts, given as words: (text, start, length, period) in order of text, start and period.

    Also returns the words that remain (over all texts) if each run keeps its first period only.
    """
    lengths = np.array([len(words) for words in texts], np.int64)
    starts = np.cumsum(lengths + 1) - lengths
    known: defaultdict[bytes, int] = defaultdict(count(len(texts) + 2).__next__)
    # Between the texts, before and behind them are numbers that occur once, which no run passes.
    numbers = np.empty(starts[-1] + lengths[-1] + 1, np.uint32)
    inside = np.ones(len(numbers), bool)
    inside[np.r_[starts - 1, len(numbers) - 1]] = False
    numbers[~inside] = np.arange(1, len(texts) + 2)
    numbers[inside] = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.uint32, int(lengths.sum()))

    long = lengths >= least
    hits = [np.empty((0, 2), np.int64)]
    for at, period in _harmonic_grid(starts[long], lengths[long]):
        same = numbers[at] == numbers[at + period]
        hits.append(np.column_stack([at[same], period[same]]))
    at, period = np.concatenate(hits).T
    if not len(at):
        return np.empty((0, 4), np.int64), np.ones(int(lengths.sum()), bool)
    ahead = CommonExtensions(numbers).lengths(at, at + period)
    end = len(numbers)
    behind = CommonExtensions(numbers[::-1]).lengths(end - at, end - at - period)
    start, stop = at - behind, at + period + ahead
    runs = np.column_stack([start, stop, period])[stop - start >= np.maximum(least, 2 * period)]
    # A stretch that repeats with several periods counts with the smallest.
    runs = np.unique(runs, axis=0)
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]

    repeats = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 1], -1)
    kept = (np.cumsum(repeats)[:-1] == 0)[inside]
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    found = np.column_stack([text, runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]])
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))], kept


def _found_in(ids: pa.Array, texts: Sequence[Sequence[bytes]], least: int) -> pa.RecordBatch:
    runs, kept = find_runs(texts, least)
    fields = [pa.array(column) for column in runs[:, 1:].T]
    bounds = pa.array(np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)), pa.int32())
    ends = np.cumsum([0, *map(len, texts)])
    repeating = set(runs[:, 0].tolist())
    collapsed = [
        b" ".join([w for w, keep in zip(words, kept[ends[i] :].tolist(), strict=False) if keep] if i in repeating else words)
        for i, words in enumerate(texts)
    ]
    listed = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.RecordBatch.from_arrays([ids, listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def repeated_passages(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """The runs of ``least`` or more words in ``docs`` (doc_id, text): doc_id, runs and collapsed.

    Words are cut at ASCII white space and numbered from 0. A run (start, length, period) holds its first
    ``period`` words at least twice and cannot be longer; runs are sorted by start, then period. collapsed
    is the text without the words that a run repeats, joined by single spaces. Every row gives a row; null
    and empty texts have no runs and an empty collapsed text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first, size, texts = batch.column("doc_id"), 0, 0, []
            for text in batch.column("text"):
                texts.append((text.as_py() or "").encode("utf-8", "surrogatepass").split())
                size += len(texts[-1])
                if size >= _WORDS:
                    yield _found_in(ids[first : first + len(texts)], texts, least)
                    first, size, texts = first + len(texts), 0, []
            if texts:
                yield _found_in(ids[first:], texts, least)

    plain = in_small_batches(docs).select("doc_id", "text")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return plain.mapInArrow(find, f"doc_id {doc_id}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
