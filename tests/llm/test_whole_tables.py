"""What the jobs over whole tables return, and what each stage of the corpus pipeline keeps."""

from __future__ import annotations

import os
import random
import re
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskpulse.llm import decontamination, language, queries, toxicity
from deskpulse.session import intermediate_tables_removed, shared_dir
from tests.conftest import data_root
from tests.llm.test_documents import components, plain_fingerprint

ROOT = "sf0.001"


@pytest.fixture(scope="module")
def texts(spark):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root(ROOT)}/documents.parquet").collect()}


def test_groups_equal_brute_force(spark, texts):
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.near_duplicates(spark, data_root(ROOT)).collect()}
    prints = {i: plain_fingerprint(text) for i, text in texts.items()}
    groups = components(prints)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in texts}


def plain_secrets(text):
    """Spans of passwords, access keys and hexadecimal strings, by plain regular expressions."""
    rules = [
        ("assign", r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A, 1, 6),
        ("access", "(AKIA[A-Z0-9]+)", 0, 1, 20), ("hex", "([0-9a-f]+)", 0, 1, 24),
    ]
    return sorted((m.start(), at, m.end()) for at, (_, p, flags, g, least) in enumerate(rules) for m in re.finditer(p, text, flags) if len(m[g]) >= least)


def test_secrets_equal_plain_patterns(spark, texts):
    kinds = ["assign", "access", "hex"]
    for r in queries.document_secrets(spark, data_root(ROOT)).collect():
        found = plain_secrets(texts[r["doc_id"]])
        assert r["spans"] == ",".join(f"{kinds[k]}:{start}:{end}" for start, k, end in found)
        assert tuple(r)[1:4] == tuple(sum(k == at for _, k, _ in found) for at in range(3))


def test_folds_and_thresholds(spark, texts):
    fold = lambda i, folds: zlib.crc32(str(i).encode()) % folds
    told = queries.document_languages(spark, data_root(ROOT)).collect()
    assert {r["doc_id"]: r["held_out"] for r in told} == {i: fold(i, 4) == 2 for i in texts}
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{data_root(ROOT)}/documents.parquet").collect()}
    judged = [r for r in told if r["held_out"] and lang[r["doc_id"]] and r["lang_pred"] != "und"]
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in judged) >= 0.95 * len(judged) > 20
    rated = queries.document_toxicity(spark, data_root(ROOT)).collect()
    assert {r["doc_id"]: r["held_out"] for r in rated} == {i: fold(i, 3) == 1 for i in texts}
    assert all(r["predicted"] == (r["score"] >= 0.7) and 0 <= r["score"] <= 1 for r in rated)


@pytest.fixture
def made_up(spark, tmp_path):
    """Documents in two made-up languages with columns named like those that stages use inside, and a benchmark."""
    rng = random.Random(2)
    write = lambda sounds: " ".join("".join(rng.choices(sounds.split(), k=3)) for _ in range(80))
    rows = [(i, write(s), k) for i in range(60) for k, s in (("aa", "ba be bi lo la"), ("bb", "kra stru gno ptk"))]
    rows = [(n, text, lang) for n, (_, text, lang) in enumerate(rows)]
    leak = " ".join(rows[7][1].split()[20:40])
    rows += [(500, rows[3][1], "aa"), (500, rows[3][1], "aa"), (501, None, "aa"), (502, "12 34", None), (503, rows[5][1] + " password = hunter22", "bb")]
    clashing = {c: F.lit(1) for c in ("score", "rejected", "lang_pred", "spans", "item_ids", "count", "root", "toxicity", "_key2")}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns(clashing)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)


def test_each_stage_keeps_the_right_documents(spark, made_up):
    docs, folder = made_up
    every = set(range(120)) | {500, 501, 502, 503}
    gone = {"language": {501, 502}, "near_duplicates": {500}, "decontamination": {7}, "secrets": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        found = {r["doc_id"]: r["text"] for r in kept.collect()}
        if name == "near_duplicates":  # a text and its copy with a secret may be alike
            gone[name] |= {503} - found.keys()
        assert every - found.keys() == gone[name]
    assert found[503].endswith(" <assign>")
    assert docs.where("doc_id = 500").count() == 2


def test_names_inside_clash_with_none_outside(spark, made_up):
    docs, folder = made_up
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert decontamination.cut_passages(docs, benchmark).columns == docs.columns
    assert decontamination.contamination_report(docs, benchmark).where("contaminated").select("doc_id").collect() == [(7,)]
    assert sorted(toxicity.score_toxicity(docs, None).columns) == sorted(docs.columns)
    assert sorted(language.identify_languages(docs, language.fit_languages(docs)).columns) == sorted(docs.columns)


def test_a_run_leaves_nothing_behind(spark, made_up):
    _, folder = made_up
    files = lambda: {p for p in Path(shared_dir(spark)).rglob("*") if p.is_file()}
    before = files()
    with intermediate_tables_removed(spark):
        corpus_pipeline.run(spark, folder).write.parquet(f"{folder}/sequences")
    assert files() == before
    assert spark.read.parquet(f"{folder}/sequences").select("doc_id").distinct().count() >= 118
    assert os.path.exists(f"{folder}/documents.parquet")
