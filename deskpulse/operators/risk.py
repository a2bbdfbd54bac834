"""How likely a new booking is to be cancelled, learned from past bookings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.events import is_cancelled
from deskpulse.functions.money import clean_double
from deskpulse.operators.features import point_in_time_join
from deskpulse.operators.profiles import client_attributes
from deskpulse.session import written

CATEGORIES = ["space_id", "workplace_type", "segment", "city", "start_hour", "start_weekday"]
AMOUNTS = ["hours", "price_per_hour", "total_price", "lead_hours", "avg_booking_value_30d", "bookings_30d"]
#: Probabilities stay this far from 0 and 1, so that one surprise cannot cost an unbounded loss.
MARGIN = 1e-6
#: How strongly coefficients are held near 0, against the weight of one booking: few bookings teach little.
CAUTION = 300.0


def booking_inputs(silver: DataFrame, profiles: DataFrame, history: DataFrame) -> DataFrame:
    """What was known of each booking when it was created, and the outcome as ``cancelled``.

    Inputs are the booking's place, times and prices, its client's profile, and the client's
    newest features of the 7 days before. Its status and load date are no inputs.
    """
    lead = F.greatest(F.lit(0), F.unix_seconds("start_ts") - F.unix_seconds("created_at")) / 3600
    bookings = silver.where(F.col("created_at").isNotNull()).select(
        "booking_id", "client_id", F.col("created_at").alias("lookup_ts"), "space_id", "workplace_type",
        F.hour("start_ts").cast("string").alias("start_hour"), F.weekday("start_ts").cast("string").alias("start_weekday"),
        "hours", "price_per_hour", "total_price", lead.alias("lead_hours"),
        is_cancelled("status").cast("double").alias("cancelled"),
    )
    # Written out, so that the joins can split a client with very many bookings.
    known = point_in_time_join(written(bookings, "created_bookings"), history.drop("segment", "city"))
    profile = written(client_attributes(profiles).select("client_id", "segment", "city"), "client_attributes")
    amounts = {c: F.log1p(F.greatest(F.lit(0.0), F.coalesce(clean_double(F.col(c).cast("double")), F.lit(0.0)))) for c in AMOUNTS}
    rate = F.coalesce(clean_double("cancelled_booking_rate_30d"), F.lit(0.0))
    return known.join(profile, "client_id", "left").withColumns(amounts | {"cancelled_booking_rate_30d": rate})


def fit_cancellation(past: DataFrame, caution: float = CAUTION) -> PipelineModel:
    """A logistic regression over all ``past`` bookings (from ``booking_inputs``)."""
    hasher = FeatureHasher(
        inputCols=[*CATEGORIES, *AMOUNTS, "cancelled_booking_rate_30d"], outputCol="inputs", numFeatures=1 << 14
    )
    model = LogisticRegression(featuresCol="inputs", labelCol="cancelled", regParam=caution / past.count(), maxIter=50)
    return Pipeline(stages=[hasher, model]).fit(past)


def cancel_probability(bookings: DataFrame, model: PipelineModel) -> DataFrame:
    """``bookings`` with ``cancel_probability``, above 0 and below 1."""
    likely = F.round(vector_to_array("probability")[1], 9)
    return model.transform(bookings).withColumn(
        "cancel_probability", F.least(F.lit(1 - MARGIN), F.greatest(F.lit(MARGIN), likely))
    )


def log_loss(probability: Column | str, outcome: str = "cancelled") -> Column:
    """Mean log loss of probabilities against outcomes of 0 and 1."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.avg(-F.log(F.when(F.col(outcome) == 1, p).otherwise(1 - p)))
