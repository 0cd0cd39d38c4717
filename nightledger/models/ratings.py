"""Predict review ratings for completed stays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit

from nightledger.models.common import HISTORY_ENDS, add_effects, fit_effects
from nightledger.sources.scratch import materialize
from nightledger.sources.tables import Source, read_table

_LOWEST, _MIDDLE, _HIGHEST = 1.0, 3.0, 5.0
# The review count at which a hotel's or guest's ratings get the same weight as the global mean.
_PRIOR_REVIEWS = 7.0


def expected_stay_rating(
    spark: SparkSession, source: Source, history_ends: date = HISTORY_ENDS
) -> DataFrame:
    """Predict a rating for each stay completed on or after ``history_ends``, reviewed or not.

    The prediction is the global mean rating of earlier stays plus hotel and guest effects. A low
    prediction for an unreviewed stay suggests a dissatisfied guest who gave no feedback.
    """
    bookings = read_table(spark, source, "bookings")
    reviews = read_table(spark, source, "reviews").select("booking_id", "rating")
    is_history = col("check_out_date") < history_ends
    history = materialize(
        reviews.join(bookings.filter(is_history), "booking_id").select(
            "hotel_id", "guest_id", "rating"
        )
    )
    global_mean = lit(history.agg(coalesce(avg("rating"), lit(_MIDDLE))).first()[0])

    history = history.withColumn("expected", global_mean)
    stays = (
        bookings.filter(~is_history & (col("booking_status") == "completed"))
        .join(reviews.groupBy("booking_id").count(), "booking_id", "left")
        .withColumn("expected", global_mean)
    )
    residual = col("rating") - col("expected")
    for key in ("hotel_id", "guest_id"):
        effects = fit_effects(history, key, residual, lit(1), _PRIOR_REVIEWS)
        history, stays = (
            add_effects(df, effects, key, "expected") for df in (history, stays)
        )
    return stays.select(
        "booking_id",
        coalesce("count", lit(0)).alias("review_count"),
        least(greatest("expected", lit(_LOWEST)), lit(_HIGHEST)).alias(
            "predicted_rating"
        ),
    )
