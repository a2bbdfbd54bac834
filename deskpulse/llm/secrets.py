"""Find secrets in texts: regular expressions behind a trigram index."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import in_small_batches


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long ``group`` of a match must be to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | re.IGNORECASE if self.any_case else re.ASCII)


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # The same matches as [0-9a-f]+ of 24 or more characters, without a stop at every short one.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

#: Groups of alternatives: of each group one alternative must occur, that is, all of its trigrams.
Query = tuple[frozenset[frozenset[str]], ...]
_MOST_STRINGS = 64


def _strings(node: Sequence) -> set[str] | None:
    """All strings that a part of a pattern can match, if they are few; else None."""
    found = {""}
    for kind, value in node:
        more: set[str] | None = None
        if kind is op.LITERAL:
            more = {chr(value)}
        elif kind is op.SUBPATTERN:
            more = _strings(value[3])
        elif kind is op.BRANCH:
            each = [_strings(branch) for branch in value[1]]
            more = None if None in each else set().union(*each)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            more = _strings(value[2])
            more = more and (more | {""} if value[0] == 0 else more)
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` must hold; empty if it needs none."""
    groups = []
    run = {""}
    for part in [*parser.parse(pattern), None]:
        strings = part and _strings([part])
        if strings and len(run) * len(strings) <= _MOST_STRINGS:
            run = {a + b.lower() for a in run for b in strings}
            continue
        alternatives = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if all(alternatives):
            groups.append(frozenset(alternatives))
        run = strings or {""}
    return tuple(groups)


def _candidates(texts: Sequence[str], queries: Sequence[Query]) -> list[set[int]]:
    """For each query the texts that can match it, from the postings of the queries' trigrams."""
    lowered = [t.lower() for t in texts]
    trigrams = {t for query in queries for group in query for alternative in group for t in alternative}
    postings = {t: {i for i, text in enumerate(lowered) if t in text} for t in trigrams}
    found = []
    for query in queries:
        rows = set(range(len(texts)))
        for group in query:
            rows &= set().union(*(set.intersection(*(postings[t] for t in each)) for each in group))
        found.append(rows)
    return found


def secret_spans(texts: Sequence[str], rules: Sequence[Rule] = RULES) -> list[list[tuple[int, int, str]]]:
    """For each text the (start, end, kind) of its secrets by start, then in the order of the rules.

    Rules are checked only in texts that hold their mandatory trigrams; a rule without any in all texts.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    compiled = [(rule, rule.compiled()) for rule in rules]
    for at, ((rule, pattern), rows) in enumerate(
        zip(compiled, _candidates(texts, [trigram_query(r.pattern) for r in rules]), strict=True)
    ):
        for i in rows:
            for m in pattern.finditer(texts[i]):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    found[i].append((m.start(), at, m.end()))
    return [[(start, end, rules[at].kind) for start, at, end in sorted(spans)] for spans in found]


def secrets_column(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The secrets of a text column: an array of start, end (code points, exclusive) and kind.

    Each batch of rows that a task reads has a trigram index of its own, so nothing is shuffled.
    A null text has none.
    """

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def spans(texts: pd.Series) -> pd.Series:
        found = secret_spans([t or "" for t in texts], rules)
        return pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in one] for one in found])

    return spans(text)


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and secrets, an array of start, end and kind; one row per document."""
    return in_small_batches(docs).select("doc_id", secrets_column(F.col("text"), rules).alias("secrets"))


def mask_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with each secret in the text replaced by its kind in angle brackets, and n_chars, if there, set anew.

    Overlapping secrets are replaced together, under the kind of the first. No document is dropped.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        found = secret_spans([t or "" for t in texts], rules)
        return pd.Series([mask(t, spans) if spans else t for t, spans in zip(texts, found, strict=True)], dtype=object)

    text = masked(F.col("text"))
    out = in_small_batches(docs).withColumn("text", text)
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def mask(text: str, spans: Sequence[tuple[int, int, str]]) -> str:
    """``text`` with its ``spans``, sorted by start, replaced."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
