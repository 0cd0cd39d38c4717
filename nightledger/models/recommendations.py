"""Recommend unvisited hotels based on co-occurrence with each guest's favourite hotel.

Each visited hotel is paired only with the guest's favourite, so training is linear in the number
of visits: it needs neither a self-join of a guest's history nor a cross join of guests and hotels.
Each favourite gets a candidate list ranked by co-occurrence count. When that list is exhausted,
recommendations fall back to the most visited hotels.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from nightledger.models.common import HISTORY_ENDS
from nightledger.operators.joins import splittable_join
from nightledger.operators.ordered import ordered_groups, position
from nightledger.reports.facts import get_active_bookings
from nightledger.sources.scratch import materialize
from nightledger.sources.tables import Source, read_table

# Identifies the fallback list, which ranks after all co-occurrence candidates.
_FALLBACK_OFFSET = 2**62
_FALLBACK_SALT_BUCKETS = 1024
_CANDIDATES_PER_TASK = 500_000
_GUEST_HOTEL_KEYS = ["guest_id", "hotel_id"]


def _load_visits(spark: SparkSession, source: Source, history_ends: date) -> DataFrame:
    """Aggregate past stays to one row per guest and hotel, excluding unknown guests and hotels."""
    return (
        get_active_bookings(spark, source)
        .filter(col("check_in_date") < history_ends)
        .groupBy("guest_id", "hotel_id")
        .agg(count("*").alias("stays"), F.max("check_in_date").alias("last_stay"))
        .join(read_table(spark, source, "hotels"), "hotel_id", "left_semi")
        .join(read_table(spark, source, "guests"), "guest_id", "left_semi")
    )


def _rank_candidates(votes: DataFrame, counted_from: int) -> DataFrame:
    """Rank all candidate hotels per favourite by descending vote count, starting at ``place`` 1."""
    vote_counts = votes.groupBy("favourite", "hotel_id").count()
    groups = ordered_groups(vote_counts, "favourite", [-col("count"), "hotel_id"])
    return groups.measure(place=position()).rows.withColumn(
        "counted_from", lit(counted_from)
    )


def _cooccurrence_votes(visits: DataFrame, guests: DataFrame) -> DataFrame:
    """Pair each guest's favourite with every other hotel they visited, in both directions."""
    return (
        splittable_join(visits, guests, ["guest_id"])
        .filter("hotel_id != favourite")
        .selectExpr(
            "stack(2, favourite, hotel_id, hotel_id, favourite) AS (favourite, hotel_id)"
        )
    )


def _page_number(place: str) -> Column:
    """Map a rank to its page number. Pages double in size: ranks 1-7, 8-15, 16-31 and so on."""
    return length(F.bin(greatest(place, lit(7)))) - 3


def _salt_bucket_count() -> Column:
    """Return the number of salt buckets for a page of candidates.

    Any guest may join to the fallback list, so its pages are salted to avoid skew. Each page is
    twice as long as the previous one and matches far fewer guests, so it gets half the buckets.
    """
    fallback_buckets = ceil(_FALLBACK_SALT_BUCKETS / F.pow(2, col("page"))).cast("int")
    return when(col("counted_from") == _FALLBACK_OFFSET, fallback_buckets).otherwise(1)


def _fill_recommendations(
    pending_guests: DataFrame,
    rankings: DataFrame,
    excluded: DataFrame,
    top: int,
    num_partitions: int,
) -> DataFrame:
    """Fill each guest's ranks after ``filled`` from ``rankings``, skipping ``excluded`` hotels."""
    pages = rankings.withColumn("page", _page_number("place"))
    pages = pages.withColumn(
        "copy", explode(sequence(lit(0), _salt_bucket_count() - 1))
    )
    candidates = (
        pending_guests.withColumn(
            "page", explode(sequence(lit(0), _page_number("depth")))
        )
        .withColumn("copy", pmod(F.hash("guest_id"), _salt_bucket_count()))
        .join(pages, ["favourite", "counted_from", "page", "copy"])
        .filter("place <= depth")
    )
    # Repartition explicitly: candidates compress so well that partitions sized by shuffle bytes
    # would each have millions of rows to sort.
    return (
        candidates.repartition(num_partitions, *_GUEST_HOTEL_KEYS)
        .join(
            excluded.repartition(num_partitions, *_GUEST_HOTEL_KEYS),
            _GUEST_HOTEL_KEYS,
            "left_anti",
        )
        .withColumn(
            "nth", row_number().over(Window.partitionBy("guest_id").orderBy("place"))
        )
        .filter(col("nth") <= top)
        .selectExpr("guest_id", "bigint(filled + nth) AS suggestion_rank", "hotel_id")
        .filter(col("suggestion_rank") <= top)
    )


def hotel_recommendations(
    spark: SparkSession, source: Source, top: int = 5, history_ends: date = HISTORY_ENDS
) -> DataFrame:
    """Return the ``top`` recommendations for each guest with a stay before ``history_ends``.

    For a guest who has visited n hotels, the best unvisited ones are within the first n + ``top``
    ranks of a list, so truncating there gives the same result as ranking every hotel. The fallback
    list is used only for guests with too few co-occurrence candidates.
    """
    visits = materialize(_load_visits(spark, source, history_ends))
    guests = materialize(
        visits.groupBy("guest_id").agg(
            F.max(struct("stays", "last_stay", "hotel_id"))["hotel_id"].alias(
                "favourite"
            ),
            (count("*") + top).alias("depth"),
        )
    )
    max_candidates = guests.agg(F.sum("depth")).first()[0] or 0
    num_partitions = max(
        max_candidates // _CANDIDATES_PER_TASK + 1,
        spark.sparkContext.defaultParallelism,
    )

    pending_guests = guests.withColumns({"counted_from": lit(0), "filled": lit(0)})
    excluded = visits.select(_GUEST_HOTEL_KEYS)
    cooccurrence_recs = _fill_recommendations(
        pending_guests,
        _rank_candidates(_cooccurrence_votes(visits, guests), 0),
        excluded,
        top,
        num_partitions,
    )
    cooccurrence_recs = materialize(
        cooccurrence_recs.withColumn(
            "filled", count("*").over(Window.partitionBy("guest_id"))
        )
    )

    pending_guests = (
        guests.join(cooccurrence_recs.filter("suggestion_rank = 1"), "guest_id", "left")
        .selectExpr("guest_id", "depth", "coalesce(filled, 0) AS filled")
        .filter(col("filled") < top)
        .withColumns({"favourite": lit(0), "counted_from": lit(_FALLBACK_OFFSET)})
    )
    excluded = excluded.unionByName(
        cooccurrence_recs.filter(col("filled") < top).select(_GUEST_HOTEL_KEYS)
    )
    popular_hotels = _rank_candidates(
        visits.withColumn("favourite", lit(0)), _FALLBACK_OFFSET
    )
    fallback_recs = _fill_recommendations(
        pending_guests, popular_hotels, excluded, top, num_partitions
    )
    return cooccurrence_recs.drop("filled").unionByName(fallback_recs)
