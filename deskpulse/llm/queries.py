"""Training-data jobs over the tables in a folder: each takes (spark, root) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.common import read_table
from deskpulse.llm.decontamination import contamination_report
from deskpulse.llm.language import fit_languages, identify_languages
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.retrieval_packing import pack_related_documents
from deskpulse.llm.search import search_documents
from deskpulse.llm.secrets import RULES, scan_secrets
from deskpulse.llm.sharding import shard_records
from deskpulse.llm.simhash import near_duplicate_groups
from deskpulse.llm.tokens import document_tokens
from deskpulse.llm.toxicity import fit_toxicity, score_toxicity
from deskpulse.llm.vectors import nearest_vectors
from deskpulse.llm.warc import archived_pages, write_archives
from deskpulse.session import run_dir

SHARDS = 8
TOKEN_LIMIT = 4096
TOXIC_FROM = 0.7


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int, held: int) -> Column:
    """Whether a document is held out from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held, F.lit(False))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many words lie in passages of the benchmark, and of which items."""
    return contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def web_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC files, read these back, and list what each record holds."""
    path = run_dir(spark, "web_archive")
    write_archives(read_table(spark, root, "pages"), path)
    return archived_pages(spark, path)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document goes in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document its SimHash fingerprint and the group of near copies that it belongs to."""
    return near_duplicate_groups(read_table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by models that a quarter of the documents had no part in."""
    docs = read_table(spark, root, "documents")
    held = _fold(4, 2)
    models = fit_languages(docs.where(~held))
    found = identify_languages(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "rejected")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document how many passwords, access keys and long hexadecimal strings it holds, and where."""
    found = scan_secrets(read_table(spark, root, "documents"))
    kinds = F.col("secrets.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The size and number of tokens of every document, and whether it is over 4096 tokens."""
    return document_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), TOKEN_LIMIT)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Which of eight equal shards each document belongs to, and to which of nine it would."""
    placed = shard_records(read_table(spark, root, "documents"), [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, by a model that a third of the labels had no part in."""
    docs = read_table(spark, root, "documents")
    held = _fold(3, 1)
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def related_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document goes in sequences of related documents."""
    return pack_related_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document of ``repeated_passages``: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    best = found.select("doc_id", "runs", "collapsed", longest.alias("best"), F.array_join(listed, "").alias("listed"))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.col2")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.col3")).alias("period"),
        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
