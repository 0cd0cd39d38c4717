"""Copies of bookings, payments and rooms that support front desk lookups without a full scan.

Each copy is sorted by its lookup key, so Parquet statistics prune a lookup to a few pages.
``stays_by_day`` is an additional copy of the active bookings, sorted by stay length bucket and
then check-in date. This also clusters check-out dates, so date filters can skip pages no matter
how long ago a stay began.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from nightledger.functions.money import to_money_or_zero
from nightledger.reports.facts import REPORT_DATE, get_active_bookings
from nightledger.sources.store import Replace, TableStore, open_store
from nightledger.sources.tables import Source, read_table

_STAY_LENGTH_BUCKET = (
    "floor(log(4, greatest(datediff(check_out_date, check_in_date), 1)))"
)


def publish_lookup_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> TableStore:
    """Publish the lookup tables atomically. Filter them by ID, or use :meth:`TableStore.lookup`."""
    store = open_store(spark, output, "lookups")
    store.keep_sorted(
        bookings="booking_id",
        payments="booking_id",
        rooms="room_id",
        stays_by_day=[_STAY_LENGTH_BUCKET, "check_in_date"],
    )
    tables = {
        name: read_table(spark, source, name)
        for name in ("bookings", "payments", "rooms")
    }
    tables["stays_by_day"] = get_active_bookings(spark, source)
    store.publish({name: Replace(df) for name, df in tables.items()})
    return store


def look_up_guests_on_date(store: TableStore, day: date) -> DataFrame:
    """Return guests arriving, departing or staying on ``day``, with room and payment totals."""
    check_in = col("check_in_date")
    check_out = col("check_out_date")
    stays_df = store["stays_by_day"].filter((check_in <= day) & (check_out >= day))

    def sum_payments(status: str) -> Column:
        return F.sum(when(col("payment_status") == status, col("amount"))).alias(status)

    payments_df = store.lookup("payments", stays_df.select("booking_id"))
    amounts_df = payments_df.groupBy("booking_id").agg(
        sum_payments("paid"), sum_payments("pending")
    )
    movement = when(check_in == day, "arrival").when(check_out == day, "departure")
    return (
        stays_df.join(amounts_df, "booking_id", "left")
        .join(
            store.lookup("rooms", stays_df.select("room_id")).drop("hotel_id"),
            "room_id",
            "left",
        )
        .select(
            "booking_id",
            "hotel_id",
            "guest_id",
            "room_id",
            movement.otherwise("staying").alias("movement"),
            "room_number",
            col("status").alias("room_status"),
            to_money_or_zero("paid").alias("paid_amount"),
            to_money_or_zero("pending").alias("pending_amount"),
        )
    )


def front_desk_lookup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    day: date = REPORT_DATE,
) -> DataFrame:
    """Publish the lookup tables and list one day's arrivals, departures and staying guests."""
    return look_up_guests_on_date(publish_lookup_tables(spark, source, output), day)
