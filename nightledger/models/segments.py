"""Cluster guests into marketing segments by booking behaviour."""

from __future__ import annotations

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
)

from nightledger.functions.money import to_money_or_zero
from nightledger.functions.stays import lead_days, nights
from nightledger.models.common import k_means
from nightledger.reports.facts import (
    get_active_bookings,
    sum_paid_by_booking,
    join_guests,
)
from nightledger.sources.scratch import materialize
from nightledger.sources.tables import Source, read_table

_FEATURE_COLUMNS = ["stay_count", "total_spend", "avg_nights", "avg_lead_days"]


def _build_guest_features(spark: SparkSession, source: Source) -> DataFrame:
    features = (
        get_active_bookings(spark, source)
        .join(
            sum_paid_by_booking(read_table(spark, source, "payments")),
            "booking_id",
            "left",
        )
        .groupBy("guest_id")
        .agg(
            count("*").alias("stay_count"),
            to_money_or_zero(F.sum("paid_amount")).alias("total_spend"),
            avg(nights()).alias("avg_nights"),
            avg(lead_days()).alias("avg_lead_days"),
        )
    )
    return join_guests(spark, source, features).select(features.columns)


def guest_segments(spark: SparkSession, source: Source, segments: int = 4) -> DataFrame:
    """Cluster guests by frequency, spend, length of stay and lead time; segment 1 spends most.

    The four features are log-transformed, so that agency accounts do not form their own cluster,
    and standardised before k-means.
    """
    log_features = array(*(log1p(greatest(name, lit(0))) for name in _FEATURE_COLUMNS))
    guests = materialize(
        _build_guest_features(spark, source).withColumn(
            "logs", array_to_vector(log_features)
        )
    )
    if guests.isEmpty():
        return guests.select(
            "guest_id", *_FEATURE_COLUMNS, lit(None).cast("bigint").alias("segment")
        )

    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_df = scaler.fit(guests).transform(guests)
    model = k_means(segments).fit(scaled_df)

    spend = [
        centre[_FEATURE_COLUMNS.index("total_spend")]
        for centre in model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(spend)), key=spend.__getitem__, reverse=True)
    segment = array_position(lit(clusters_by_spend), col("prediction")).alias("segment")
    return model.transform(scaled_df).select("guest_id", *_FEATURE_COLUMNS, segment)
