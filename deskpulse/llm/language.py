"""Tell the language of texts with character language models."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import in_small_batches, release_memory, text_blocks

ORDER = 4
UNKNOWN = "und"
#: Documents per language that the models are fitted on, about, or all if there are fewer; as many others, at most, set the limits.
SAMPLE_DOCUMENTS = 5_000
#: Characters per language that they are fitted on, about, where its documents are long.
SAMPLE_CHARACTERS = 200_000_000
#: A character that no model knows is one of so many.
_ALPHABET = 1 << 12
_BLOCK = 1 << 19
#: Longer texts are judged like texts of this many characters when it comes to chance.
_SURE = 400
#: The share of a language's texts whose deviation from the usual sets its limit, and the least such deviation.
_NEARLY_ALL = 0.99
_LEAST_DEVIATION = 6.0
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _grams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 4-grams of several texts as 64-bit numbers, where each text's begin, and how many it has.

    Texts are lower-cased, and what is not a letter is one space. A 4-gram is hashed to the 16-bit
    codes of its characters side by side, so that equal hashes mean equal 4-grams.
    """
    padded = ["   " + _NOT_LETTERS.sub(" ", t.lower()).strip() + " " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.minimum(codes, 0xFFFF).astype(np.uint64)
    sizes = np.array([len(p) for p in padded])
    ends = np.cumsum(sizes)
    grams = codes[:-3] << np.uint64(48) | codes[1:-2] << np.uint64(32) | codes[2:-1] << np.uint64(16) | codes[3:]
    inside = np.ones(len(codes), bool)
    for back in (1, 2, 3):
        inside[ends - back] = False  # these would reach into the next text
    counts = sizes - 3
    return grams[inside[:-3]], np.cumsum(counts) - counts, counts


@dataclass
class KneserNey:
    """An interpolated Kneser-Ney model of one language, each order a sorted array of hashes with its values."""

    grams: list[np.ndarray] = field(default_factory=list)
    shares: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    left_over: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray) -> KneserNey:
        """From the distinct 4-grams of a language, sorted, and how often each occurs.

        Lower orders count in how many different contexts a gram occurs, not how often.
        """
        model = cls()
        for order in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
            contexts, which = np.unique(grams >> np.uint64(16), return_inverse=True)
            total = np.bincount(which, counts)
            model.grams.insert(0, grams)
            model.shares.insert(0, (counts - discount) / total[which])
            model.contexts.insert(0, contexts)
            model.left_over.insert(0, discount * np.bincount(which) / total)
            if order > 1:
                grams, counts = np.unique(grams & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)
        return model

    def information(self, grams: np.ndarray) -> np.ndarray:
        """The bits that the last character of each 4-gram tells after the three before it."""
        chance = np.full(len(grams), 1 / _ALPHABET)
        for order in range(1, ORDER + 1):
            part = grams & np.uint64((1 << 16 * order) - 1)
            rest = _values(self.contexts[order - 1], self.left_over[order - 1], part >> np.uint64(16), 1.0)
            chance = _values(self.grams[order - 1], self.shares[order - 1], part, 0.0) + rest * chance
        return -np.log2(chance)


def _values(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


@dataclass
class LanguageModels:
    """The models of several languages, and above which information a text is in none of them."""

    languages: list[str]
    models: list[KneserNey]
    usual: np.ndarray
    spread: np.ndarray

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text the summed bits under each model, and its number of characters."""
        grams, starts, counts = _grams(texts)
        distinct, which = np.unique(grams, return_inverse=True)
        bits = [np.add.reduceat(m.information(distinct)[which], starts) for m in self.models]
        return np.column_stack(bits), counts

    def identify(self, texts: Sequence[str | None]) -> pd.DataFrame:
        """Per text: language, score, rejected, and bits per character (null without letters)."""
        bits = np.zeros((len(texts), len(self.languages)))
        chars = np.zeros(len(texts), np.int64)
        lettered = np.zeros(len(texts), bool)
        for rows, blocks in _blocks(texts):
            lettered[rows] |= [any(map(str.isalpha, b)) for b in blocks]
            if self.languages:
                more, counts = self.cross_entropies(blocks)
                np.add.at(bits, rows, more)
                np.add.at(chars, rows, counts)
        out = pd.DataFrame({"language": UNKNOWN, "score": 0.0, "rejected": True, "bits": None}, index=range(len(texts)))
        told = np.flatnonzero(lettered) if self.languages else np.zeros(0, int)
        if len(told):
            mean = bits[told] / chars[told, None]
            best = mean.argmin(axis=1)
            lowest = mean.min(axis=1)
            sure = np.minimum(chars[told], _SURE)
            out.loc[told, "language"] = np.array(self.languages, object)[best]
            out.loc[told, "score"] = 1 / np.exp2((lowest[:, None] - mean) * sure[:, None]).sum(axis=1)
            out.loc[told, "rejected"] = (lowest - self.usual[best]) * np.sqrt(sure) > self.spread[best]
            out.loc[told, "bits"] = lowest
        return out.astype({"bits": "float64"})


def _blocks(texts: Sequence[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """All texts in groups of blocks of bounded size, each with the rows that its blocks belong to."""
    rows, blocks, size = [], [], 0
    for row, text in enumerate(texts):
        for block in text_blocks(text or "", _BLOCK):
            rows.append(row)
            blocks.append(block)
            size += len(block)
            if size >= _BLOCK:
                yield rows, blocks
                rows, blocks, size = [], [], 0
    if rows:
        yield rows, blocks


def _count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for (language, trial), texts in frame.groupby(["lang", "trial"])["text"]:
            for _, blocks in _blocks(list(texts)):
                grams, counts = np.unique(_grams(blocks)[0], return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": grams.view(np.int64), "n": counts, "n_trial": counts * trial})
    release_memory()


def _fitted(grams: pd.DataFrame, counts: str) -> LanguageModels:
    """Models from the 4-grams of each language, sorted, that occur by the column ``counts``; they reject nothing yet."""
    each = {k: g for k, g in grams[grams[counts] > 0].groupby("lang")}
    models = [KneserNey.fit(g["gram"].to_numpy(), g[counts].to_numpy()) for g in each.values()]
    return LanguageModels(list(each), models, np.zeros(len(each)), np.full(len(each), np.inf))


def identified(text: Column, models: LanguageModels, session: DataFrame) -> Column:
    """``models.identify`` of a text column, as a struct; ``session`` is any DataFrame of the session."""
    shared = session.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("struct<language: string, score: double, rejected: boolean, bits: double>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = shared.value.identify(list(texts))
        release_memory()
        return found

    return identify(text)


def fit_languages(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModels:
    """Models of the languages in ``docs`` (doc_id, text, lang), from about ``sample`` documents of each.

    Of languages with long documents fewer are drawn, about ``SAMPLE_CHARACTERS`` in all. Rows without text or lang are left out. Documents are drawn by a hash of doc_id. The limits for
    rejection come from as many others. Where there are too few for both, models of half the
    documents find the limits on the other half, and the final models are fitted on all that
    ``sample`` allows. Without rows the models know no language.
    """
    known = in_small_batches(docs).where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.sum(F.char_length("text")).alias("characters")).collect()
    if not sizes:
        return LanguageModels([], [], np.zeros(0), np.zeros(0))
    steps = 1 << 20

    def drawn_below(most: float) -> Column:
        shares = {r["lang"]: min(most, sample / r["n"], SAMPLE_CHARACTERS / max(1, r["characters"])) for r in sizes}
        return F.create_map(*[F.lit(x) for k, share in shares.items() for x in (k, int(steps * share))])[F.col("lang")]

    whole, half = drawn_below(1.0), drawn_below(0.5)
    drawn = known.withColumn("_draw", F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(steps)))
    grams = (
        drawn.where(F.col("_draw") < whole)
        .select("lang", "text", (F.col("_draw") < half).alias("trial"))
        .mapInPandas(_count_grams, "lang string, gram long, n long, n_trial long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), F.sum("n_trial").alias("n_trial"))
        .toPandas()
    )
    grams["gram"] = grams["gram"].to_numpy(np.int64).view(np.uint64)
    grams = grams.sort_values("gram")
    found = _fitted(grams, "n")
    trial = found if grams["n"].equals(grams["n_trial"]) else _fitted(grams, "n_trial")
    others = drawn.where((F.col("_draw") >= half) & (F.col("_draw") < 2 * half))
    judged = others.select("lang", F.char_length("text").alias("size"), identified(F.col("text"), trial, docs).alias("is"))
    judged = judged.where("is.bits is not null and is.language = lang").select(
        "lang", F.col("is.bits").alias("bits"), F.least(F.lit(_SURE), F.greatest("size", F.lit(1))).alias("sure")
    ).toPandas()
    for i, language in enumerate(found.languages):
        own = judged[judged["lang"] == language]
        if len(own):
            found.usual[i] = own["bits"].median()
            # Twice what nearly all stay under, as single odd texts can deviate by any amount. The least
            # leaves room for texts unlike any in a small sample.
            deviations = (own["bits"] - found.usual[i]) * np.sqrt(own["sure"])
            found.spread[i] = 2 * max(_LEAST_DEVIATION, deviations.quantile(_NEARLY_ALL))
    return found


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and rejected, in place of columns of these names.

    The language is that whose model needs the fewest bits per character; of equal ones the first by
    name. A null text, or one without letters, is ``und``, scores 0 and is rejected. A text in none
    of the known languages is rejected too, but still gets the nearest one.
    """
    found = in_small_batches(docs).withColumn("_language", identified(F.col("text"), models, docs))
    return found.select(
        *[c for c in docs.columns if c not in ("lang_pred", "score", "rejected")],
        F.col("_language.language").alias("lang_pred"),
        F.col("_language.score").alias("score"),
        F.col("_language.rejected").alias("rejected"),
    )


def drop_unknown_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` without the texts that ``identify_languages`` rejects, null ones too; columns stay as they are."""
    return in_small_batches(docs).where(~identified(F.col("text"), models, docs)["rejected"])
