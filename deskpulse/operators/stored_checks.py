"""Quality rules over all loads ever taken, kept up to date without reading old loads again.

What a rule finds in later loads is added to what was stored. Only uniqueness also depends on the
values of earlier loads: a bitmap of their hashes tells which new values can be repeats at all, and
earlier loads are read only if there are any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.quality import Rule, evaluate_rules, unique_value
from deskpulse.session import remove_run_dirs, run_dir
from deskpulse.sources.files import list_partition_values, path_exists

#: Bits of a bitmap, 4 MB. Take about 100 for each distinct value expected; with fewer, results stay
#: right, but earlier loads are read more often.
POSITIONS = 1 << 25


def finished_checks(spark: SparkSession, root: str) -> list[str]:
    """The load dates up to which results are stored in ``root``, in order."""
    found = list_partition_values(spark, root, "upto")
    return [d for d in found if path_exists(spark, f"{root}/upto={d}/results/_SUCCESS")]


def extend_checks(loads: DataFrame, rules: list[Rule], root: str, positions: int = POSITIONS) -> list[str]:
    """Bring the results in ``root`` up to the newest of ``loads``, which come in order of ``dt``.

    ``rules`` and ``positions`` must stay the same for a folder. Returns the rules for which earlier loads were read.
    """
    spark = loads.sparkSession
    done = finished_checks(spark, root)
    earlier = F.col("dt") <= F.lit(done[-1] if done else None).cast("date")
    new = loads.where(~earlier) if done else loads
    newest = new.agg(F.max("dt")).first()[0]
    if newest is None:
        return []
    new, target = new.where(F.col("dt") <= F.lit(newest)), f"{root}/upto={newest}"
    repeats = {}
    for rule in (r for r in rules if r.kind == "expect_unique"):
        values = _hashed_values(new, rule, positions)
        bits = values.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
        bits.write.mode("overwrite").parquet(f"{target}/seen/{rule.name}")
        if done:
            seen = spark.read.parquet(*[f"{root}/upto={d}/seen/{rule.name}" for d in done])
            seen = seen.groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
            byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            known = values.join(seen, "bucket").where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1)
            possible = run_dir(spark, "possible_repeats")
            known.select("value").write.parquet(possible)
            found = spark.read.schema(known.select("value").schema).parquet(possible)
            if not found.isEmpty():
                old = _hashed_values(loads.where(earlier), rule, positions)
                repeats[rule.name] = found.join(old, "value", "left_semi").count()
            remove_run_dirs(spark, possible)
    more = F.lit(0)
    for name, count in repeats.items():
        more = F.when(F.col("rule") == name, F.lit(count)).otherwise(more)
    results = evaluate_rules(new, rules).select("rule", "evaluated", (F.col("unexpected_count") + more).alias("unexpected_count"))
    results.coalesce(1).write.mode("overwrite").parquet(f"{target}/results")
    return list(repeats)


def _hashed_values(rows: DataFrame, rule: Rule, positions: int) -> DataFrame:
    """The distinct values that a uniqueness rule looks at, each with its place in the bitmap."""
    values = rows.select(unique_value(rule, rows.schema).alias("value")).where("value is not null").distinct()
    place = F.pmod(F.xxhash64("value"), F.lit(positions)) + 1
    return values.select("value", F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))


def read_checks(spark: SparkSession, root: str) -> DataFrame:
    """rule, evaluated, unexpected_count and success over all loads taken so far."""
    stored = [f"{root}/upto={d}/results" for d in finished_checks(spark, root)]
    rows = spark.read.schema("rule string, evaluated long, unexpected_count long").parquet(*stored) if stored else (
        spark.createDataFrame([], "rule string, evaluated long, unexpected_count long"))
    total = rows.groupBy("rule").agg(F.sum("evaluated").alias("evaluated"), F.sum("unexpected_count").alias("unexpected_count"))
    return total.withColumn("success", F.col("unexpected_count") == 0)
