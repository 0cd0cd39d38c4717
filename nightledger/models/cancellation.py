"""Predict the probability that a booking will be cancelled."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p, signum

from nightledger.functions.stays import is_cancelled, lead_days, nights
from nightledger.models.common import HISTORY_ENDS, add_effects, fit_effects
from nightledger.sources.scratch import materialize
from nightledger.sources.tables import Source, create_literal_df, read_table

# Knots of the piecewise lead-time effect, in days. The slope can change at each knot.
_LEAD_KNOTS = (0, 30, 90, 150)
_PRIOR_WEIGHT = 6.0


def _build_profiles(bookings: DataFrame, history_ends: date) -> DataFrame:
    """Select the keys, features, label and training-set flag for each booking."""
    return bookings.select(
        "booking_id",
        "hotel_id",
        "guest_id",
        lead_days().alias("lead"),
        nights().alias("nights"),
        col("num_guests").alias("party"),
        is_cancelled().alias("cancelled"),
        (col("check_in_date") < history_ends).alias("is_history"),
    )


def _signed_log(col_name: str) -> Column:
    return signum(col_name) * log1p(F.abs(col(col_name).cast("double")))


def _fit_log_odds(history: DataFrame) -> Column:
    """Fit a logistic regression on booking features and return its log-odds expression.

    The history is aggregated once by features and label, and the model is fitted on those rows,
    weighted by count. Features are log-scaled so that outliers do not dominate. Coefficients are
    rounded so that the result does not depend on task completion order.
    """
    log_lead = _signed_log("lead")
    features = [
        *(greatest(log_lead - math.log1p(knot), lit(0.0)) for knot in _LEAD_KNOTS),
        _signed_log("nights"),
        _signed_log("party"),
    ]
    group_cols = ["lead", "nights", "party", "cancelled"]
    # One pseudo-observation per class keeps the fit finite on a single-class or empty history.
    prior = create_literal_df(
        history.sparkSession,
        (
            dict(lead=0, nights=1, party=1, cancelled=outcome, count=1)
            for outcome in (False, True)
        ),
        "lead int, nights int, party int, cancelled boolean, count bigint",
    )
    training_df = materialize(
        history.groupBy(group_cols)
        .count()
        .unionByName(prior)
        .select(
            array_to_vector(array(*features)).alias("features"),
            col("cancelled").cast("double").alias("label"),
            "count",
        )
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        training_df
    )
    intercept, *weights = (
        round(float(w), 5) for w in (model.intercept, *model.coefficients)
    )
    return sum(
        (feature * weight for feature, weight in zip(features, weights)), lit(intercept)
    )


def cancellation_risk(
    spark: SparkSession, source: Source, history_ends: date = HISTORY_ENDS
) -> DataFrame:
    """Score bookings that check in on or after ``history_ends`` and include the actual outcome.

    The log-odds come from a regression on lead time, length of stay and party size, plus hotel
    and guest effects, each estimated with one damped Newton step on the residuals.
    """
    bookings = materialize(
        _build_profiles(read_table(spark, source, "bookings"), history_ends)
    )
    is_history = col("is_history")
    bookings = bookings.withColumn(
        "log_odds", _fit_log_odds(bookings.filter(is_history))
    )

    probability = 1 / (1 + exp(-col("log_odds")))
    residual = col("cancelled").cast("int") - probability
    weight = probability * (1 - probability)
    for key in ("hotel_id", "guest_id"):
        effects = fit_effects(
            bookings.filter(is_history), key, residual, weight, _PRIOR_WEIGHT
        )
        bookings = add_effects(bookings, effects, key, "log_odds")
    return bookings.filter(~is_history).select(
        "booking_id", "cancelled", probability.alias("cancel_probability")
    )
