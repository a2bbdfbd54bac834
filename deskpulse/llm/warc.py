"""Write web pages as WARC archives and read archives back in parallel, with DataFrame functions.

A page's record block is its payload alone, without HTTP headers. Pages that repeat a payload get
revisit records, which name the page that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.common import stored

#: What every record starts with; the rest of the version, 0 or 1, and a line break follow.
MAGIC = "WARC/1."
VERSIONS = ("0\r\n", "1\r\n")
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest in base32: 32 upper-case characters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), _HEX32, _BASE32)


def _id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in a value are escaped."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, least: int = 0) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to WARC files in folder ``path``.

    Of pages with equal payloads of at least ``least`` bytes that with the smallest page_id is the
    response, the others revisit it. A null html is an empty payload. Rows that repeat the smallest
    page_id are responses, and so are pages without id if no equal page has one.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", F.octet_length(payload).alias("size"), sha1_base32(payload).alias("digest"))
    repeated = (
        digested.where(F.col("size") >= least)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1 and refers_to is not null")
        .select(F.col("digest").alias("_repeated"), "refers_to")
    )
    # Written out, its size is known: only a small table is broadcast, and a frequent payload can be split.
    repeated = stored(repeated, "repeated_payloads")
    rows = pages.select("page_id", "url", payload.alias("payload"), sha1_base32(payload).alias("digest"))
    rows = rows.join(repeated, F.col("digest") == F.col("_repeated"), "left")
    again = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    size = F.octet_length("payload")
    record = F.concat(
        F.lit(MAGIC + VERSIONS[-1]),
        _field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _id(F.col("page_id"))),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _field("WARC-Profile", F.when(again, F.lit(REVISIT_PROFILE))),
        _field("WARC-Refers-To", F.when(again, _id(F.col("refers_to")))),
        _field("X-Payload-Length", F.when(again, size)),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.when(again, 0).otherwise(size)),
        F.lit("\r\n"),
        F.when(again, "").otherwise(F.col("payload")),
    )
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The stretches between two occurrences of the magic, whether or not a record starts there.

    They are stored, payloads and all: Spark may cut the files otherwise when it reads them again, so
    nothing that is found out about one read would hold for the next.
    """
    text = spark.read.option("lineSep", MAGIC).text(path)
    head = F.substring_index("value", END, 1)
    versioned = F.col("value").startswith(VERSIONS[0]) | F.col("value").startswith(VERSIONS[1])
    read = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.octet_length("value").alias("size"),
        F.octet_length(head).alias("head"),
        F.when(versioned, _header(head, "Content-Length").cast("long")).alias("length"),
        "value",
    )
    return stored(read, "archive_segments", compression="zstd")


def _header(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?i)(?:^|\n){name}: *([^\r\n]*)", 1)
    return F.when(found != "", found)


def _reached(jumps: DataFrame) -> DataFrame:
    """The (file, start) that ``jumps`` (file, start, next) lead to from the start of each file.

    Every round doubles how far a jump reaches, so the rounds grow with the logarithm of the chain.
    """
    reached = stored(jumps.where("start = 0").select("file", "start"), "reached_records")
    count = reached.count()
    while True:
        landed = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        landed = landed.join(jumps, ["file", "start"], "left_semi")
        reached = stored(reached.union(landed).distinct(), "reached_records")
        before, count = count, reached.count()
        if count == before:
            return reached
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        jumps = stored(
            jumps.join(further, ["file", "next"], "left").select("file", "start", F.coalesce("further", "next").alias("next")),
            "record_jumps",
        )


def _inner_segments(segments: DataFrame) -> DataFrame:
    """The segments that lie inside a record, with the ``owner`` (its ``at``): file, at, owner.

    Each task gives every candidate record the offset where its successor would start. Candidates
    that follow each other in a block form a run; jumps between runs then show which are reached
    from the start of the file. A record's magic inside a payload is not reached.
    """
    order = Window.partitionBy("file", "block").orderBy("at")
    magic, end = len(MAGIC), len(END)
    sized = segments.select("file", "block", "at", "size", "head", "length")
    sized = sized.withColumn("_in_block", F.sum(F.col("size") + magic).over(order) - F.col("size") - magic)
    sized = stored(sized, "archive_places")
    blocks = sized.groupBy("file", "block").agg(F.sum(F.col("size") + magic).alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_before"))
    # What is in front of a file's first magic is no candidate; its start is negative. Archives have nothing there.
    start = F.col("_before") + F.col("_in_block") - magic
    span = F.lit(magic + 2 * end) + F.col("head") + F.col("length")
    found = sized.join(blocks, ["file", "block"]).withColumn("start", start).where("start >= 0")
    found = found.select("file", "block", "at", "start", (F.col("start") + span).alias("next"), (F.col("start") + magic + F.col("size")).alias("stop"))
    follows = F.coalesce(F.lag("next").over(order) == F.col("start"), F.lit(False))
    found = stored(found.withColumn("follows", follows), "archive_candidates")
    strange = sized.where("block = 0 and _in_block = 0 and size > 0").select("file")
    strange = strange.union(found.where("start = 0 and next is null").select("file")).first()
    if strange:
        raise ValueError(f"{strange['file']} does not start with a WARC/1.0 or WARC/1.1 record")

    # A run also ends where a jump from elsewhere lands.
    leads = F.coalesce(F.lead("follows").over(order), F.lit(False))
    targets = found.withColumn("leads", leads).where("not leads and next is not null")
    targets = targets.select("file", F.col("next").alias("start"), F.lit(True).alias("target")).distinct()
    opened = found.join(targets, ["file", "start"], "left").withColumn("opens", ~F.col("follows") | F.col("target").isNotNull())
    runs = opened.withColumn("run", F.sum(F.col("opens").cast("int")).over(order))
    runs = stored(runs.select("file", "block", "run", "at", "start", "next", "stop"), "archive_runs")
    jumps = runs.groupBy("file", "block", "run").agg(F.min("start").alias("start"), F.max_by("next", "at").alias("next"))
    jumps = stored(jumps, "record_jumps")
    true_runs = jumps.join(_reached(jumps.select("file", "start", "next")), ["file", "start"], "left_semi")
    false_runs = stored(jumps.join(true_runs, ["file", "block", "run"], "left_anti").select("file", "block", "run"), "false_runs")
    marked = runs.join(false_runs.withColumn("inner", F.lit(True)), ["file", "block", "run"], "left")
    # Inside a record is what starts before its end, behind the last record that was reached.
    so_far = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    record = F.last(F.when(F.col("inner").isNull(), F.struct("at", "next")), ignorenulls=True).over(so_far)
    held = marked.withColumn("record", record).where("inner and start < record.next")
    return stored(held.select("file", "at", F.col("record.at").alias("owner")), "inner_segments")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC/1.0 and WARC/1.1 files in ``path``. Compressed files must be unpacked before.

    Returns file, record_type, record_id, target_uri, payload_digest, refers_to, payload_length (as the
    headers give them, the length also for revisits) and payload (binary). Large files are read in
    parallel from any offset. Bytes that look like a record inside a payload stay payload. A file that
    starts with anything else is an error.
    """
    segments = _segments(spark, path)
    inner = _inner_segments(segments)
    segments = segments.withColumn("head", F.substring_index("value", END, 1))
    value = F.col("value").cast("binary")
    split = inner.select("file", "at", "owner").union(inner.select("file", F.col("owner").alias("at"), "owner")).distinct()
    split = stored(split.select(F.col("file").alias("_file"), F.col("at").alias("_at"), "owner"), "split_records")
    marked = segments.join(split, (F.col("file") == F.col("_file")) & (F.col("at") == F.col("_at")), "left")
    # A file starts with the magic, so the stretch before it is empty.
    marked = marked.where("size > 0 or owner is not null")
    whole = marked.where("owner is null").select("file", "head", "length", value.alias("value"))
    pieces = marked.where("owner is not null").groupBy("file", "owner").agg(
        F.min_by("head", "at").alias("head"),
        F.min_by("length", "at").alias("length"),
        F.array_sort(F.collect_list(F.struct("at", value.alias("value")))).alias("parts"),
    )
    magic = F.lit(MAGIC).cast("binary")
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, magic, part["value"]))
    # The first piece has no magic in front.
    pieces = pieces.select("file", "head", "length", F.substring(joined, len(MAGIC) + 1, 2**31 - 1).alias("value"))
    head = F.col("head")
    return whole.union(pieces).select(
        "file",
        _header(head, "WARC-Type").alias("record_type"),
        _header(head, "WARC-Record-ID").alias("record_id"),
        _header(head, "WARC-Target-URI").alias("target_uri"),
        F.regexp_replace(_header(head, "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        _header(head, "WARC-Refers-To").alias("refers_to"),
        F.coalesce(_header(head, "X-Payload-Length").cast("long"), F.col("length")).alias("payload_length"),
        F.substring("value", F.octet_length(head) + len(END) + 1, F.col("length").cast("int")).alias("payload"),
    )


def page_of(record_id: Column) -> Column:
    """The page_id in a record id that ``write_archives`` gave, or null."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per record in ``path``: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Size and digest of a response are taken from the payload that was read, those of a revisit from its headers.
    """
    revisit = F.col("record_type") == "revisit"
    return read_archives(spark, path).select(
        page_of(F.col("record_id")).alias("page_id"),
        F.when(revisit, F.col("payload_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(sha1_base32(F.col("payload"))).alias("payload_digest"),
        "record_type",
        page_of(F.col("refers_to")).alias("refers_to"),
    )
