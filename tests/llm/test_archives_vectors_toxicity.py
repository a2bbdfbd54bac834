"""Archives by round trip, vector search by brute force and toxicity by held-out labels."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest

from deskpulse.llm import toxicity, vectors, warc


def test_pages_survive_the_archive(spark, tmp_path):
    """Payloads that hold records of their own, read in blocks that cut through records."""
    magic = warc.MAGIC + warc.VERSIONS[-1]
    inner = f"{magic}Content-Length: 5\r\n\r\ninner"  # made up to look like a record
    pages = [(1, "u", "<p>"), (2, None, None), (3, "a\r\nWARC-Type: x", ""), (4, "u", "<p>"), (5, "u", magic), (6, "u", magic + inner),
             (7, "u", inner), (8, "u", inner + warc.END + inner), (9, "u", "é" * 900 + inner), (None, "u", "<p>"), (None, "u", "solo"), (11, "u", "WARC/1.1\r")]
    pages += [(i, "u", str(i) * (i % 50) + (inner if i % 7 == 0 else "")) for i in range(100, 180)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table.coalesce(2), str(tmp_path / "warc"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = sorted(map(tuple, warc.archived_pages(spark, str(tmp_path / "warc")).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    first = {}
    for page, _, html in pages:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    want = []
    for page, _, html in pages:
        data = (html or "").encode()
        to = first.get(html or "", page)
        again = to != page
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", to if again else None))
    assert got == sorted(want, key=str)


def old_record(payload):
    """A record as another program may write it, made up for the test."""
    return f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\ncontent-length: {len(payload)}\r\n\r\n{payload}\r\n\r\n"


def test_files_may_be_cut_otherwise_between_reads(spark, tmp_path):
    payloads = [f"{i} " + old_record("inner") * (i % 3) for i in range(60)]
    (tmp_path / "old.warc").write_bytes("".join(map(old_record, payloads)).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
        records = warc.read_archives(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "331")
        assert sorted(r["payload"].decode() for r in records.collect()) == sorted(payloads)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("start", ["junk " + old_record("x"), "WARC/0.9\r\nContent-Length: 0\r\n\r\n\r\n\r\n", "WARC/1.7\r\nContent-Length: 0\r\n\r\n\r\n\r\n"])
def test_other_files_are_refused(spark, tmp_path, start):
    (tmp_path / "other.warc").write_bytes(start.encode())
    with pytest.raises(ValueError, match="does not start with a WARC"):
        warc.read_archives(spark, str(tmp_path))


@pytest.mark.parametrize("relax", [1.0, 1.3])
def test_nearest_vectors(spark, relax):
    rng = np.random.default_rng(4)
    points = np.round(rng.normal(size=(3000, 6)), 1).astype(np.float32)
    points[50:80] = points[0]  # ties
    odd = [(5000, None), (5001, [0.0] * 6), (5002, [1.0, None] + [0.0] * 4), (5003, [float("nan")] * 6), (5004, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)] + odd, "vec_id long, embedding array<float>")
    got = vectors.nearest_vectors(table, table.where("vec_id % 100 = 0"), 10, relax).collect()
    assert len(got) == 300
    hits = 0
    for query in range(0, 3000, 100):
        away = np.sqrt(((points[query].astype(float) - points.astype(float)) ** 2).sum(axis=1))
        away[query] = np.inf
        best = np.lexsort((np.arange(3000), away))[:10]
        own = [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query]
        hits += len({i for i, _ in own} & set(best))
        if relax == 1:
            assert own == [(i, away[i]) for i in best]
    assert hits >= 0.9 * 300


def test_toxicity_on_held_out_texts(spark):
    """Made-up chatter, some of it with insults, one of which is in no lexicon."""
    rng = random.Random(6)
    plain = [a + b for a in "ba be do fu ga".split() for b in "lim nor pex tur vam zil".split()]
    rows = []
    for i in range(900):
        toxic = int(i % 5 == 0)
        words = rng.choices(plain, k=30) + (rng.choices(["idiot", "worthless", "scum", "glorpface"], k=3) if toxic else [])
        rows.append((i, " ".join(rng.sample(words, len(words))), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = table.select("doc_id", "text").union(spark.createDataFrame([(9001, None), (9002, "")], "doc_id long, text string"))
    model = toxicity.fit_toxicity(docs, table.where("doc_id < 600").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, model).collect()}
    held = [(scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows if i >= 600]
    assert sum(held) >= 0.97 * len(held)
    assert scores[9001] == scores[9002] < 0.5
    assert toxicity.fit_toxicity(docs, table.limit(0).select("doc_id", "toxic")) is None
