"""Find and remove benchmark passages in training documents, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import lower_ascii, stored, text_key

#: Everything that is not a digit, a lower-case ASCII letter or a non-ASCII character.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: The window table is broadcast up to this many rows (about 200 bytes each); a larger one is joined by shuffle.
BROADCAST_WINDOWS = 500_000


def words_of(text: Column) -> Column:
    """The normalised words of a text, in order; none for a null text."""
    words = F.array_remove(F.split(lower_ascii(text), SEPARATORS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _windows(df: DataFrame, length: Column) -> DataFrame:
    """One row per place of ``df.words`` at which a window of ``length`` words starts."""
    last = F.size("words") - length + 1
    places = F.when((last >= 1) & (length >= 1), F.sequence(F.lit(1), last))
    return df.select("*", F.explode(places).alias("start")).withColumn(
        "passage", F.slice("words", F.col("start"), length)
    )


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct word windows of benchmark ``items`` (item_id, text) with the items that hold them.

    An item with fewer than ``window`` words is one window; one without words has none.
    """
    worded = items.select("item_id", words_of(F.col("text")).alias("words"))
    length = F.least(F.lit(window), F.size("words"))
    return (
        _windows(worded.withColumn("length", length), F.col("length"))
        .groupBy(F.col("passage").alias("known"), "length")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("known_hash", F.xxhash64("known"))
    )


def _covered(spans: Column) -> Column:
    """How many words the (start, length) ``spans`` cover together."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(F.lit(0), end - F.greatest(seen["end"], span["start"]))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["words"] + new).alias("words"))

    return F.aggregate(F.array_sort(spans), zero, add, lambda seen: seen["words"])


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per contaminated document: the word spans that occur in ``items`` and whose they are.

    ``docs`` has doc_id and text. Returns doc_id, text_key, spans (array of start, length, in
    words from 1) and item_ids. Each document window is looked up by hash in the set of
    benchmark windows, which is broadcast when counted small, and a hit is verified word by word.
    Rows that repeat both id and text share one result row. Items without id mark words but are
    not listed.
    """
    known = benchmark_windows(items, window)
    size = known.agg(F.count("*").alias("rows"), F.collect_set("length").alias("lengths")).first()
    if size["rows"] <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    worded = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words"))
    lengths = sorted(size["lengths"]) or [window]
    length = F.lit(lengths[0]) if len(lengths) == 1 else F.explode(F.array(*map(F.lit, lengths)))
    placed = _windows(worded.withColumn("span_length", length), F.col("span_length")).select(
        "doc_id", "text_key", "start", "span_length", "passage", F.xxhash64("passage").alias("passage_hash")
    )
    same_words = F.coalesce(F.col("passage") == F.col("known"), F.lit(False))
    hits = placed.join(known, (F.col("passage_hash") == F.col("known_hash")) & same_words)
    return hits.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", F.col("span_length").alias("length"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
    )


def _beside(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` (with ``_key``) beside what was found in them, if anything."""
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_found"), F.col("spans").alias("_spans"), F.col("item_ids").alias("_items"))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_found")), "left")


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its words, how many lie in benchmark windows, and the items found.

    A null or empty text has no words and is clean; an empty ``items`` leaves every document clean.
    """
    counted = docs.select(
        "doc_id", text_key(F.col("text")).alias("_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words")
    )
    items_found = F.coalesce("_items", F.array().cast("array<bigint>"))
    hit = F.coalesce(_covered(F.col("_spans")), F.lit(0)).cast("long")
    return _beside(counted, find_passages(docs, items, window)).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items_found.cast("array<string>")), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; columns and other rows stay as they are."""
    found = find_passages(docs.select("doc_id", "text"), items, window).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_found")
    )
    # Written out, its size is known: if it is small, as usual, the texts need not be shuffled.
    found = stored(found, "contaminated_documents")
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (text_key(docs["text"]) == found["_found"])
    return docs.join(found, same, "left_anti")


def cut_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with benchmark passages cut out of the text; the rest of each text stays as it was."""
    keyed = docs.withColumn("_key", text_key(F.col("text")))
    # The text as alternating words and separators; a word is told by its first character.
    runs = F.regexp_extract_all("text", F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"), F.lit(1))
    first_is_word = F.col("text").rlike(r"^[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]").cast("int")

    def kept(run: Column, i: Column) -> Column:
        # The separator after a cut word goes with it.
        word = F.floor((i + 1 + first_is_word) / 2)
        return ~F.exists("_spans", lambda s: (word >= s["start"]) & (word < s["start"] + s["length"]))

    cut = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join(F.filter(runs, kept), ""))
    return _beside(keyed, find_passages(docs.select("doc_id", "text"), items, window)).select(
        *[cut.alias("text") if c == "text" else F.col(c) for c in docs.columns]
    )
