"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.llm.common import read_table
from deskpulse.llm.decontamination import drop_contaminated
from deskpulse.llm.language import drop_unknown_languages, fit_languages
from deskpulse.llm.packing import pack_documents
from deskpulse.llm.queries import tokenizer_file
from deskpulse.llm.secrets import mask_secrets
from deskpulse.llm.simhash import drop_near_duplicates
from deskpulse.session import intermediate_tables_removed, remove_run_dirs, run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages that the documents are marked with."""
    return drop_unknown_languages(docs, fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_document_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, access keys and long hexadecimal strings in the texts."""
    return mask_secrets(docs)


def pack_training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_document_secrets),
    ("packing", pack_training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    What a stage keeps is written to the shared folder, and removed once the next one has been. The last
    stage's result still reads such tables; call ``run`` in ``intermediate_tables_removed`` to remove these
    too when that is written.
    """
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        kept = run_dir(spark, f"pipeline_{name}")
        with intermediate_tables_removed(spark):
            found = stage(spark, docs, sf_dir)
            found.write.parquet(kept)
        docs = spark.read.schema(found.schema).parquet(kept)
        if before:
            remove_run_dirs(spark, before)
        before = kept
    return STAGES[-1][1](spark, docs, sf_dir)
