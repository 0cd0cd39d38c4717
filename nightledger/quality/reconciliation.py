"""Reconciliation of report totals against the stored tables.

Reports drop rows whose hotel, room or guest is missing, and one report counts rows several times.
Every source row is traced through the joins that each report needs, independently of the
report's own code. Excluded and overcounted rows must account exactly for any difference.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from nightledger.functions.stays import is_paid
from nightledger.operators.frames import union_all
from nightledger.operators.joins import splittable_join
from nightledger.reports import demand, guests, revenue, service
from nightledger.reports.facts import BOOKING_PAYMENTS, get_paid_payments
from nightledger.schema import TABLES
from nightledger.sources.scratch import Scratch, scratch_space
from nightledger.sources.store import Draft, Replace, open_store
from nightledger.sources.tables import Source, read_table

_TOTAL_TYPE = "decimal(28,2)"


class ReconciliationError(RuntimeError):
    """Raised when excluded and overcounted rows do not reconcile a report with its source."""


class _TotalSpec(NamedTuple):
    """A report total to reconcile.

    ``column`` is the report column to sum, ``reasons`` lists the flags that exclude a source row,
    and ``times`` is a SQL expression for how many times an included row is counted.
    """

    report: Callable[[SparkSession, Source], DataFrame]
    column: str
    reasons: tuple[str, ...]
    times: str = "1"


_MISSING_ROOM_TYPE_REASONS = ("no_room", "no_room_type")
_TOTAL_SPECS = {
    "payments": (
        _TotalSpec(
            revenue.revenue_by_hotel, "total_revenue", ("no_booking", "no_hotel")
        ),
        _TotalSpec(
            revenue.revenue_by_room_type,
            "revenue",
            ("no_booking", *_MISSING_ROOM_TYPE_REASONS, "no_room_hotel"),
        ),
        _TotalSpec(
            revenue.revenue_rank_in_state, "revenue", ("no_booking", "no_hotel")
        ),
        _TotalSpec(revenue.monthly_revenue_growth, "revenue", ("no_booking",)),
        _TotalSpec(
            guests.guest_spend_quartiles, "total_spend", ("no_booking", "no_guest")
        ),
    ),
    "bookings": (
        _TotalSpec(
            demand.bookings_by_room_type, "times_booked", _MISSING_ROOM_TYPE_REASONS
        ),
        _TotalSpec(demand.bookings_by_city, "total_bookings", ("no_hotel",)),
        _TotalSpec(demand.bookings_by_month, "total_bookings", ()),
        _TotalSpec(demand.cancellation_rate_by_hotel, "total_bookings", ("no_hotel",)),
        _TotalSpec(
            service.bookings_per_staff,
            "total_bookings",
            ("no_hotel", "no_staff"),
            "staff",
        ),
    ),
    "reviews": (
        _TotalSpec(
            service.average_rating_by_hotel,
            "num_reviews",
            ("no_booking", "no_hotel", "too_few_reviews"),
        ),
    ),
}


def _trace_bookings(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each booking with its hotel's ``staff`` count and a flag for each unmatched join."""

    def flag_orphans(df: DataFrame, parent: str, flag_name: str) -> DataFrame:
        join_key = TABLES[parent].key
        parent_keys = tables[parent].select(join_key, lit(False).alias(flag_name))
        return df.join(parent_keys, join_key, "left").fillna(True, [flag_name])

    rooms = flag_orphans(
        flag_orphans(tables["rooms"], "room_types", "no_room_type"),
        "hotels",
        "no_room_hotel",
    )
    staff_counts = tables["staff"].groupBy("hotel_id").agg(count("*").alias("staff"))
    return (
        tables["bookings"]
        .select("booking_id", "guest_id", "hotel_id", "room_id")
        .transform(flag_orphans, "hotels", "no_hotel")
        .transform(flag_orphans, "guests", "no_guest")
        .join(
            rooms.select("room_id", "no_room_type", "no_room_hotel"), "room_id", "left"
        )
        .transform(splittable_join, staff_counts, ["hotel_id"], "left")
        .withColumns({"no_room": isnull("no_room_type"), "no_staff": isnull("staff")})
        .drop("guest_id", "room_id")
    )


def _trace_source_rows(
    tables: dict[str, DataFrame], scratch: Scratch
) -> dict[str, DataFrame]:
    """Return each source table's rows with exclusion flags and the ``value`` added to a total."""
    bookings = scratch.stage(_trace_bookings(tables))

    def join_bookings(df: DataFrame) -> DataFrame:
        joined = df.join(bookings, "booking_id", "left")
        return joined.withColumn("no_booking", isnull("hotel_id"))

    paid_payments = (
        tables["payments"].filter(is_paid()).withColumnRenamed("amount", "value")
    )
    reviews = join_bookings(tables["reviews"].select("review_id", "booking_id"))
    too_few_reviews = (count("*") < service.MIN_REVIEWS).alias("too_few_reviews")
    hotel_flags = reviews.groupBy("hotel_id").agg(too_few_reviews)
    reviews = splittable_join(reviews, hotel_flags, ["hotel_id"], "left")
    return {
        "payments": scratch.stage(
            join_bookings(paid_payments.select("payment_id", "booking_id", "value"))
        ),
        "bookings": bookings.withColumn("value", lit(1)),
        "reviews": scratch.stage(reviews).withColumn("value", lit(1)),
    }


def _classify_rows(table: str, traced_df: DataFrame) -> DataFrame:
    """Return one row per source row and report.

    ``reason`` says why the report excludes the row. If null, the row is counted ``times`` times.
    """
    classifications = (
        struct(
            lit(spec.report.__name__).alias("report_name"),
            coalesce(
                *(when(col(reason), reason) for reason in spec.reasons),
                lit(None).cast("string"),
            ).alias("reason"),
            expr(spec.times).cast("bigint").alias("times"),
        )
        for spec in _TOTAL_SPECS[table]
    )
    source_table = lit(table).alias("source_table")
    record_id = col(TABLES[table].key)
    return traced_df.select(
        source_table,
        record_id.alias("record_id"),
        "value",
        inline(array(*classifications)),
    )


def _sum_or_zero(value: Column | str, alias: str) -> Column:
    return coalesce(F.sum(value), lit(0)).cast(_TOTAL_TYPE).alias(alias)


def reconcile_report_totals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Reconcile each report's total with its source, showing excluded and overcounted amounts.

    Also publishes ``left_out_rows``, which lists each excluded row and the reason.
    """
    required_tables = (name for name in TABLES if name != "seasonal_pricing")
    tables = {name: read_table(spark, source, name) for name in required_tables}
    staged = Draft(open_store(spark, output, "reconciliation"))
    is_excluded = col("reason").isNotNull()
    value = col("value")
    with scratch_space(spark) as scratch:
        tables[BOOKING_PAYMENTS] = scratch.stage(get_paid_payments(spark, source))
        classified_rows = union_all(
            _classify_rows(*item)
            for item in _trace_source_rows(tables, scratch).items()
        )
        report_totals = (
            spec.report(spark, tables).agg(
                lit(spec.report.__name__).alias("report_name"),
                lit(table).alias("source_table"),
                _sum_or_zero(spec.column, "reported"),
            )
            for table, specs in _TOTAL_SPECS.items()
            for spec in specs
        )
        summary = (
            union_all([classified_rows, *report_totals])
            .groupBy("report_name", "source_table")
            .agg(
                _sum_or_zero(value, "source_total"),
                _sum_or_zero("reported", "report_total"),
                _sum_or_zero(when(is_excluded, value), "left_out"),
                _sum_or_zero(
                    when(~is_excluded, value * (col("times") - 1)), "overcounted"
                ),
            )
        )
        excluded_rows = classified_rows.filter(is_excluded).drop("times")
        staged.write_all(
            {"left_out_rows": Replace(excluded_rows), "report_totals": Replace(summary)}
        )

    mismatch_condition = "report_total != source_total - left_out + overcounted"
    if mismatches := staged["report_totals"].filter(mismatch_condition).collect():
        raise ReconciliationError(f"these totals do not add up: {mismatches}")
    staged.publish()
    return staged["report_totals"]
