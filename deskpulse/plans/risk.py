"""Cancellation risk of new bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import risk
from deskpulse.operators.cleaning import clean_bookings
from deskpulse.session import prepare_session, run_dir, written
from deskpulse.sources.tables import read_table


def booking_cancellation_risk(
    spark: SparkSession, root: str, split: str = "2026-06-01 00:00:00", target: str | None = None
) -> DataFrame:
    """How likely each booking created from ``split`` on is to be cancelled, learned from all before.

    Folder ``target`` (by default one of its own in the shared folder) gets the trained model, the
    scores and a report: the mean log loss of the scores, and that of giving every booking the share
    of cancelled ones among those learned from. Without any booking to learn from, all scores are 0.5.
    """
    prepare_session(spark)
    target = target or run_dir(spark, "cancellation_risk")
    inputs = written(
        risk.booking_inputs(
            clean_bookings(read_table(spark, root, "booking_loads")),
            read_table(spark, root, "client_profiles"),
            read_table(spark, root, "feature_snapshots"),
        ),
        "booking_inputs",
    )
    is_new = F.col("lookup_ts") >= F.lit(split).cast("timestamp")
    past, new = inputs.where(~is_new), inputs.where(is_new)
    share = past.agg(F.avg("cancelled")).first()[0]
    if share is None:
        scored = new.withColumn("cancel_probability", F.lit(0.5))
    else:
        model = risk.fit_cancellation(past)
        model.write().save(f"{target}/model")
        scored = risk.cancel_probability(new, model)
    scored.select("booking_id", "cancel_probability", "cancelled").write.parquet(f"{target}/scores")
    scores = spark.read.parquet(f"{target}/scores")
    same_for_all = F.lit(min(1 - risk.MARGIN, max(risk.MARGIN, 0.5 if share is None else share)))
    scores.agg(
        F.count("*").alias("bookings"),
        risk.log_loss("cancel_probability").alias("log_loss"),
        risk.log_loss(same_for_all).alias("log_loss_of_share"),
    ).write.parquet(f"{target}/report")
    return scores.select("booking_id", "cancel_probability")
