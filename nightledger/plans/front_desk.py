"""Process book and cancel calls, keeping bookings, payments and rooms consistent.

The jobs work on their own published copies of the tables, in the store at ``output``. The store
also contains:

``call_log``         every processed call, with its outcome or rejection reason
``booking_changes``  an INSERT or UPDATE row for each booking added or cancelled
``refunds``          each payment that a cancel call refunded

All tables are published atomically. Calls already in the log are skipped, so a job can be
restarted, or rerun with additional calls, against the same ``output``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from nightledger.functions.money import to_money, to_money_or_zero
from nightledger.operators.frames import union_all
from nightledger.operators.joins import semi_join
from nightledger.operators.keyed import upsert
from nightledger.reservations.admission import (
    ACCEPTED,
    PAYMENT_IDS,
    ROOM_CALENDAR,
    decide_book_calls,
)
from nightledger.reservations.calls import (
    BOOK,
    CANCEL,
    STAY_DATE_COLUMNS,
    filter_calls_by_type,
)
from nightledger.reservations.cancellation import (
    cancel_matching_bookings,
    with_cancel_outcomes,
    refund_payments,
)
from nightledger.reservations.changes import get_latest_room_statuses
from nightledger.schema import BOOKINGS, PAYMENTS, ROOMS
from nightledger.sources.merge import get_new_records
from nightledger.sources.scratch import Scratch, materialize, scratch_space
from nightledger.sources.store import (
    Append,
    Change,
    Replace,
    TableStore,
    Upsert,
    open_store,
)
from nightledger.sources.tables import Source, read_table

# Maps each index table to its base table and its columns, listed in sort order.
_INDEX_TABLES = {
    ROOM_CALENDAR: (
        BOOKINGS,
        ["room_id", *STAY_DATE_COLUMNS, "booking_id", "booking_status"],
    ),
    PAYMENT_IDS: (PAYMENTS, ["payment_id"]),
}


@dataclass(frozen=True)
class _CallEffects:
    """The log entries, change feed records and table rows produced by a batch of calls."""

    log: DataFrame
    changes: DataFrame
    bookings: DataFrame
    payments: DataFrame

    def then(self, later: _CallEffects) -> _CallEffects:
        """Merge these effects with ``later``, whose rows take precedence on matching keys."""
        return _CallEffects(
            union_all([self.log, later.log]),
            union_all([self.changes, later.changes]),
            upsert(self.bookings, later.bookings, [BOOKINGS.key]),
            upsert(self.payments, later.payments, [PAYMENTS.key]),
        )


class FrontDesk:
    """Converts batches of calls of the given types into changes to the tables in ``store``."""

    def __init__(
        self,
        source: Source,
        store: TableStore,
        call_types: Sequence[str] = (BOOK, CANCEL),
        tables: Sequence[str] = ("bookings", "payments", "rooms", "guests", "hotels"),
    ) -> None:
        self.store = store
        self.call_types = call_types
        store.start_from(
            {name: read_table(store.spark, source, name) for name in tables}
        )

    def prepare_for_small_batches(self) -> None:
        """Publish every table sorted by its lookup key, as a one-time setup step."""
        store = self.store
        store.keep_sorted(
            bookings="booking_id",
            payments="booking_id",
            rooms="room_id",
            guests="guest_id",
            hotels="hotel_id",
            call_log="request_seq",
            **{name: columns for name, (_, columns) in _INDEX_TABLES.items()},
        )
        if BOOK in self.call_types:
            for name, (table, columns) in _INDEX_TABLES.items():
                store.start_from({name: store[table.name].select(columns)})
        if store.unpublished:
            store.publish({name: Replace(store[name]) for name in store.unpublished})

    def serve(self, calls_df: DataFrame, scratch: Scratch) -> dict[str, Change]:
        """Process the calls not yet in the call log and return the changes to publish."""
        calls_df = filter_calls_by_type(calls_df, *self.call_types)
        calls_df = materialize(
            get_new_records(self.store, "call_log", calls_df, ["request_seq"])
        )
        if CANCEL not in self.call_types:
            return self._table_changes(self._book(calls_df, scratch))
        cancel_calls_df = filter_calls_by_type(calls_df, CANCEL)
        book_effects = None
        existing_df = self.store.lookup("bookings", calls_df.select("booking_id"))
        if BOOK in self.call_types:
            # Scan bookings once to find both the IDs already in use and the bookings to cancel.
            existing_df = scratch.stage(existing_df)
            book_effects = self._book(calls_df, scratch, cancel_calls_df, existing_df)
        cancel_effects = self._cancel(
            cancel_calls_df, existing_df, book_effects, scratch
        )
        effects = book_effects.then(cancel_effects) if book_effects else cancel_effects
        return {
            **self._table_changes(effects),
            "refunds": Append(cancel_effects.payments),
        }

    def _book(
        self,
        calls_df: DataFrame,
        scratch: Scratch,
        cancel_calls_df: DataFrame | None = None,
        existing_df: DataFrame | None = None,
    ) -> _CallEffects:
        book_calls_df = filter_calls_by_type(calls_df, BOOK)
        outcomes_df = scratch.stage(
            decide_book_calls(
                book_calls_df, cancel_calls_df, self.store, stored=existing_df
            )
        )
        accepted_df = outcomes_df.filter(col("outcome") == ACCEPTED)
        bookings_df = _new_bookings(accepted_df)
        log_df = outcomes_df.withColumn("amount_refunded", to_money(lit(0)))
        return _CallEffects(
            log_df,
            _to_change_feed(bookings_df, "INSERT"),
            bookings_df,
            _new_payments(accepted_df),
        )

    def _cancel(
        self,
        cancel_calls_df: DataFrame,
        existing_df: DataFrame,
        book_effects: _CallEffects | None,
        scratch: Scratch,
    ) -> _CallEffects:
        bookings_df = existing_df.withColumn("request_seq", lit(None))
        payments_df = self.store.lookup(
            "payments", cancel_calls_df.select("booking_id")
        )
        if book_effects:
            bookings_df = union_all([bookings_df, book_effects.bookings])
            payments_df = union_all([payments_df, book_effects.payments])
        cancelled_df = scratch.stage(
            cancel_matching_bookings(cancel_calls_df, bookings_df)
        )
        refunds_df = scratch.stage(refund_payments(cancelled_df, payments_df))
        log_df = with_cancel_outcomes(cancel_calls_df, cancelled_df, refunds_df)
        return _CallEffects(
            log_df, _to_change_feed(cancelled_df, "UPDATE"), cancelled_df, refunds_df
        )

    def _table_changes(self, effects: _CallEffects) -> dict[str, Change]:
        changes = {
            "bookings": Upsert(
                effects.bookings.select(BOOKINGS.columns), [BOOKINGS.key]
            ),
            "payments": Upsert(
                effects.payments.select(PAYMENTS.columns), [PAYMENTS.key]
            ),
            "call_log": Append(effects.log),
            "booking_changes": Append(effects.changes),
        }
        for name, (table, columns) in _INDEX_TABLES.items():
            if name in self.store:
                changes[name] = Upsert(
                    changes[table.name].rows.select(columns), [table.key]
                )
        if "rooms" in self.store:
            statuses_df = materialize(get_latest_room_statuses(effects.changes))
            affected_rooms_df = self.store.lookup(
                "rooms", statuses_df.select("room_id")
            )
            updated_rooms_df = affected_rooms_df.drop("status").join(
                statuses_df, "room_id"
            )
            changes["rooms"] = Upsert(
                updated_rooms_df.select(ROOMS.columns), [ROOMS.key]
            )
        return changes


def _new_bookings(accepted_df: DataFrame) -> DataFrame:
    return accepted_df.selectExpr(
        "booking_id",
        "guest_id",
        "hotel_id",
        "room_id",
        "cast(requested_at AS date) AS booking_date",
        "check_in AS check_in_date",
        "check_out AS check_out_date",
        "try_cast(num_guests AS smallint) AS num_guests",
        "'confirmed' AS booking_status",
        "cast(NULL AS string) AS old_status",
        "request_seq",
        "requested_at",
    )


def _new_payments(accepted_df: DataFrame) -> DataFrame:
    return accepted_df.selectExpr(
        "booking_id AS payment_id",
        "booking_id",
        "cast(requested_at AS date) AS payment_date",
        "amount",
        "'credit_card' AS payment_method",
        "'paid' AS payment_status",
    )


def _to_change_feed(bookings_df: DataFrame, op: str) -> DataFrame:
    """Convert bookings to the ``booking_changes`` schema expected by the feed's consumers."""
    return bookings_df.selectExpr(
        "request_seq AS seq",
        f"'{op}' AS op",
        *(name for name in BOOKINGS.columns if name != "booking_status"),
        "old_status",
        "booking_status AS new_status",
        "requested_at AS changed_at",
        "requested_at AS received_at",
    )


def process_all_calls(
    spark: SparkSession, source: Source, output: str | None, *call_types: str
) -> TableStore:
    """Process the source's calls of the given types and publish the results."""
    front_desk = FrontDesk(source, open_store(spark, output, "front-desk"), call_types)
    with scratch_space(spark) as scratch:
        front_desk.store.publish(
            front_desk.serve(read_table(spark, source, "booking_requests"), scratch)
        )
    return front_desk.store


def book_rooms(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process book calls in order, preventing double bookings, and return each call's outcome."""
    log_df = process_all_calls(spark, source, output, BOOK)["call_log"]
    return filter_calls_by_type(log_df, BOOK).select(
        "request_seq", "booking_id", "room_id", "outcome"
    )


def book_rooms_inserted_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process book calls and return each inserted booking joined to its payment."""
    store = process_all_calls(spark, source, output, BOOK)
    inserts_df = store["booking_changes"].filter(col("op") == "INSERT")
    payments_df = store["payments"].filter(col("payment_id") == col("booking_id"))
    return semi_join(store["bookings"], inserts_df, ["booking_id"]).join(
        payments_df, "booking_id"
    )


def cancel_bookings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process cancel calls and report refunded and pending payments per affected booking."""
    store = process_all_calls(spark, source, output, CANCEL)
    affected_df = (
        store["booking_changes"]
        .filter(col("op") == "UPDATE")
        .groupBy("booking_id")
        .agg(min_by("old_status", "seq").alias("old_status"))
    )
    refund_totals_df = (
        store["refunds"]
        .groupBy("booking_id")
        .agg(count("*").alias("refunds"), F.sum("amount").alias("amount"))
    )
    pending_df = store["payments"].filter(col("payment_status") == "pending")
    return (
        affected_df.join(store["bookings"], "booking_id")
        .join(refund_totals_df, "booking_id", "left")
        .join(pending_df.groupBy("booking_id").count(), "booking_id", "left")
        .select(
            "booking_id",
            "old_status",
            "booking_status",
            coalesce("refunds", lit(0)).alias("payments_refunded"),
            to_money_or_zero("amount").alias("amount_refunded"),
            coalesce("count", lit(0)).alias("payments_pending"),
        )
    )


def replay_reservation_calls(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process book and cancel calls in request order, so cancelled nights can be rebooked."""
    is_rejected = (col("call_type") == BOOK) & (col("outcome") != ACCEPTED)
    outcome = when(is_rejected, "rejected").otherwise(col("outcome")).alias("outcome")
    log_df = process_all_calls(spark, source, output, BOOK, CANCEL)["call_log"]
    return log_df.select(
        "request_seq", "call_type", "booking_id", outcome, "amount_refunded"
    )


def look_up_bookings(
    spark: SparkSession, source: Source, keys_df: DataFrame
) -> DataFrame:
    """Return status, payment totals and room status for existing IDs in ``keys_df.booking_id``."""

    def read_matching_rows(table: str) -> DataFrame:
        return semi_join(read_table(spark, source, table), keys_df, ["booking_id"])

    def sum_payments(status: str) -> Column:
        return F.sum(when(col("payment_status") == status, col("amount"))).alias(status)

    amounts_df = (
        read_matching_rows("payments")
        .groupBy("booking_id")
        .agg(sum_payments("paid"), sum_payments("refunded"))
    )
    return (
        read_matching_rows("bookings")
        .join(amounts_df, "booking_id", "left")
        .join(read_table(spark, source, "rooms"), "room_id", "left")
        .select(
            "booking_id",
            "room_id",
            "booking_status",
            to_money_or_zero("paid").alias("paid_amount"),
            to_money_or_zero("refunded").alias("refunded_amount"),
            col("status").alias("room_status"),
        )
    )


def replay_status_lookup(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process all calls, then look up every booking they reference in the published tables."""
    store = process_all_calls(spark, source, output, BOOK, CANCEL)
    return look_up_bookings(spark, store, store["call_log"])
