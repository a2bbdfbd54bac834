"""Count tokens of texts of any length with a SentencePiece model."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import in_small_batches

#: Texts longer than this many characters are encoded in chunks of this size.
CHUNK = 50_000
OVERLAP = 256
#: What stands for a space in the model's tokens.
_SPACE = "▁"


@lru_cache(maxsize=4)
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """The model at ``path``, read once per Python process."""
    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=4)
def words_stand_alone(path: str) -> bool:
    """Whether no token of the model reaches from the end of a word over the space behind it.

    Then the texts before and behind such a place are encoded independently of each other.
    """
    model = load_model(path)
    return not any(_SPACE in model.id_to_piece(i).lstrip(_SPACE) for i in range(model.vocab_size()))


def _token_starts(model: sentencepiece.SentencePieceProcessor, text: str, start: int, end: int) -> np.ndarray:
    """Where in ``text`` the tokens of its part from ``start`` to ``end`` begin."""
    offsets = model.encode(text[start:end], return_type="offset_mapping")["offsets"]
    return np.fromiter((begin for begin, _ in offsets), np.int64, len(offsets)) + start


def _ends_word(text: str, i: int) -> bool:
    """Whether a space at ``i`` follows a word: a place that no token reaches over."""
    return text[i] == " " and i > 0 and text[i - 1] not in (" ", _SPACE)


def chunked_count(text: str, model: sentencepiece.SentencePieceProcessor, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, encoded in chunks that overlap.

    Two neighbouring encodings are spliced where both begin a token at the end of a word. If the
    overlap has no such place it is widened, and if the whole chunk has none, the chunk is.
    """
    total = done = head = 0
    size = chunk
    starts = _token_starts(model, text, 0, size)
    while (end := head + size) < len(text):
        width, splice = overlap, None
        while splice is None and width < size:
            gap = next((i for i in range(max(done + 1, end - width), end) if _ends_word(text, i)), None)
            if gap is not None:
                # The model puts a space before its input, which stands for the one at the gap.
                again = _token_starts(model, text, gap + 1, gap + 1 + chunk)
                common = np.intersect1d(starts, again[again > gap + 1])
                splice = next((int(i) for i in common[::-1] if _ends_word(text, i)), None)
            width *= 4
        if splice is None:
            size *= 2
            starts = _token_starts(model, text, head, head + size)
        else:
            total += int(((starts >= done) & (starts < splice)).sum())
            done, head, size, starts = splice, gap + 1, chunk, again
    return total + int((starts >= done).sum())


def count_tokens(text: str, path: str, chunk: int = CHUNK) -> int:
    """The number of tokens that the model at ``path`` makes of the whole ``text``."""
    model = load_model(path)
    if len(text) <= chunk or not words_stand_alone(path):
        return len(model.encode(text))
    return chunked_count(text, model, chunk)


def token_count_column(text: Column, path: str, chunk: int = CHUNK) -> Column:
    """``count_tokens`` of a text column; 0 for a null text."""

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series([count_tokens(t or "", path, chunk) for t in texts], dtype="int64")

    return counts(text)


def document_tokens(docs: DataFrame, path: str, limit: int, chunk: int = CHUNK) -> DataFrame:
    """Per document (doc_id, text): n_bytes in UTF-8, n_tokens, and whether these are over ``limit``.

    Null and empty texts have 0 of both.
    """
    counted = in_small_batches(docs).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count_column(F.col("text"), path, chunk).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
