"""Ranked search, repeated passages and packing of related documents against plain Python versions."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskpulse.llm import queries, repetition, retrieval_packing, search

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# --- search ---

def plain_ranking(docs, items, depth):
    """The best documents of each item by scoring every document."""
    terms = lambda text: re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    counts = [(i, Counter(terms(text))) for i, text in docs]
    known = [c for _, c in counts if c]
    total, words = len(known), sum(sum(c.values()) for c in known)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(terms(text))
    found = set()
    for item, asked in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in c for c in known) + 1))) for t in asked}
        scored = []
        for i, c in counts:
            damping = 10 + 90 * sum(c.values()) * total // max(words, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * damping)) for t in asked if c[t])
            if score > 0:
                scored.append((-score, i is None, i or 0))
        found |= {(item, rank, None if missing else i, -score) for rank, (score, missing, i) in enumerate(sorted(scored)[:depth], 1)}
    return found


def test_search_equals_scoring_every_document(spark, documents, odd, monkeypatch):
    monkeypatch.setattr(search, "PASS_TERMS", 100)  # takes more than one pass
    rng = random.Random(8)
    vocabulary = [f"{c}{n}" for c in "abÉ" for n in range(60)]
    weights = [1 / (n + 1) for n in range(180)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 60))) + rng.choice(["", "!", "\xa0x"]) for _ in range(300)]
    docs = documents(*enumerate(texts, 10), *enumerate(texts[:20], 500), (None, texts[0]), (None, texts[0])).union(odd)
    # One item has over 64 terms, one shares its id with another row, and some have none.
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 30])))) for i in range(12)]
    items += [(20, " ".join(vocabulary)), (0, "w4, NO id"), (30, None), (31, "!?"), (None, "two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = search.search_documents(docs.repartition(3), benchmark, 7)
    assert {tuple(r) for r in got.collect()} == plain_ranking([(r["doc_id"], r["text"]) for r in docs.collect()], items, 7)
    assert search.search_documents(docs.limit(0), benchmark).isEmpty()
    assert search.search_documents(docs, benchmark.limit(0)).isEmpty()


# --- repeated passages ---

def plain_runs(words, least=12):
    """All runs of a text by trying every period from every word."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("seed", range(30))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(rng.randint(1, 8)):
        size, kinds = rng.choice([0, 1, 11, 12, 40, 200]), rng.choice([1, 2, 3, 90])
        words = [b"%d" % rng.randrange(kinds) for _ in range(size)]
        start = rng.randrange(size + 1)
        period = 1 + (size - start) // rng.randint(3, 9)
        texts.append([words[i] if i < start else words[start + (i - start) % period] for i in range(size)])
    runs, kept = repetition.find_runs(texts)
    assert [[tuple(r[1:]) for r in runs.tolist() if r[0] == i] for i in range(len(texts))] == [plain_runs(t) for t in texts]
    dropped = [{i for s, n, p in plain_runs(t) for i in range(s + p, s + n)} for t in texts]
    assert kept.tolist() == [i not in gone for t, gone in zip(texts, dropped, strict=True) for i in range(len(t))]


def test_passages_are_collapsed(documents, odd):
    line = "all rights are reserved by us"
    rows = documents((10, f"Intro.\n{line}\n{line}\t{line} all rights, end"), (11, "no " * 12), (12, "no " * 11)).union(odd)
    got = {r["doc_id"]: r for r in repetition.repeated_passages(rows).collect()}
    assert got[10]["collapsed"] == f"Intro. {line} rights, end" and [tuple(r) for r in got[10]["runs"]] == [(1, 19, 6)]
    assert (got[11]["collapsed"], got[12]["runs"]) == ("no", [])
    assert {got[i]["collapsed"] for i in (1, 2)} == {""} and len(got[5]["collapsed"].split()) == 9974  # the words of the long text recur
    assert repetition.repeated_passages(rows).count() == rows.count()
    assert repetition.repeated_passages(rows.limit(0)).isEmpty()


def test_run_digests(documents):
    found = repetition.repeated_passages(documents((1, "x " * 13 + "a b c " * 7), (2, "a b"), (3, None)))
    one, two, none = (tuple(r)[1:] for r in queries.run_digests(found).orderBy("doc_id").collect())
    digest = lambda text: found.sparkSession.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert one == (2, 13, 21, 3, 7000, digest("0,13,1\n13,21,3\n"), digest("x a b c"))
    assert two == (0, None, None, None, None, digest(""), digest("a b")) and none[-1] == digest("")


# --- packing of related documents ---

def test_related_packing_holds_every_id_once(odd, documents):
    tokenizer = Tokenizer.from_file(BYTES)
    docs = documents((20, "a b " * 63 + "a b"), (21, "Two  spaces \n \n and <|endoftext|> marks... I'LL 中文 ŉ")).union(odd)
    sequences, pieces = defaultdict(list), defaultdict(set)
    for r in retrieval_packing.pack_related_documents(docs, BYTES, 128).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].add((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]))
    short = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
        short += end < 128
    assert short <= 8  # one for each task at most
    for row in docs.where("doc_id <> 3").collect():
        ids, end = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1], 0
        for start, length, checksum, tokens in sorted(pieces[row["doc_id"]]):
            assert (start, tokens) == (end, len(ids))
            end += length
            assert zlib.crc32(np.array(ids[start:end], "<u4").tobytes()) == checksum
        assert end == len(ids)
    assert retrieval_packing.pack_related_documents(docs.limit(0), BYTES).isEmpty()


def test_words_are_put_together_from_known_parts(monkeypatch):
    tokenizer = retrieval_packing.ByteTokenizer(BYTES)
    tokenizer.encode("a house!!\nHouse, größer")
    looked_up = []
    monkeypatch.setattr(retrieval_packing._Words, "whole", lambda self, text: looked_up.append(text) or b"")
    tokenizer.encode("a größer!!\nHouse!! größer,\nHouse house,")
    assert looked_up == []


def test_ids_equal_those_of_whole_texts():
    tokenizer, plain = retrieval_packing.ByteTokenizer(BYTES), Tokenizer.from_file(BYTES)
    rng = random.Random(4)
    # Texts made up for this test, of parts that are cut in different ways.
    parts = [*"abSéŉɏɐ中1²ª×_-.,\t\r\x1c\x85\xa0\u0301🙂", "'s", "'ll", "<|endoftext|>", *"\n\n\n", *" " * 8]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_scores_equal_plain_bm25():
    rng = np.random.default_rng(5)
    texts = [np.minimum(rng.geometric(0.1, rng.integers(1, 60)), 99).astype("<u2") for _ in range(40)]  # common and rare tokens
    rarity, mean = rng.random(100), 30.0
    index = retrieval_packing.InvertedIndex(texts, rarity, mean)
    counts = [Counter(text.tolist()) for text in texts]
    for document in range(len(texts)):
        want = [sum(rarity[t] * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * len(text) / mean)) for t in counts[document] if c[t])
                for c, text in zip(counts, texts, strict=True)]
        np.testing.assert_allclose(index.scores(document), want, rtol=1e-5)


def test_neighbours_share_their_topic(documents):
    rng = random.Random(3)
    topics = [[f"{c}{rng.randrange(10**6)}" for _ in range(60)] for c in "abcdefghij"]
    docs = documents(*((i, " ".join(rng.choices(topics[i % 10], k=25) + rng.choices(["the", "of", "is"], k=25))) for i in range(600)))
    held = retrieval_packing.pack_related_documents(docs, BYTES).groupBy("sequence_id").agg(F.collect_set(F.col("doc_id") % 10).alias("topics"), F.count("*").alias("n"))
    mean = held.where("n > 4").agg(F.avg(F.size("topics"))).first()[0]
    assert mean < 2.5  # about eight if they were packed in any order
