"""Decide booking calls in parallel, with the same result as sequential processing.

Calls can conflict on room nights or on booking IDs, which create dependencies across rooms.

1. Joins resolve the checks that do not depend on other booking calls: arguments, foreign keys,
   stored IDs and stored stays. This includes cancel calls, since a booking made at any point
   holds its nights exactly until the next cancel call for its ID.
2. Joins also resolve the calls that share neither a room night nor an ID with any other call.
3. The remaining calls are swept in order within logical partitions (the ``lane`` column),
   initially one per room. A call stays undecided if an earlier call in another partition may
   still claim its ID, as do later calls that overlap its nights.
4. Partitions connected by the IDs of undecided calls are then merged, so every later sweep
   decides all of its input. Large partitions are processed one batch per pass, while joins
   reject deferred calls that conflict with stays already admitted.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from nightledger.functions.stays import is_cancelled
from nightledger.operators.components import connected_components
from nightledger.operators.frames import union_all
from nightledger.operators.intervals import with_overlap_totals
from nightledger.operators.joins import splittable_join, with_match
from nightledger.operators.ordered import ordered_groups, running_min
from nightledger.operators.sweep import (
    ROWS_PER_SWEEP,
    compress_stay_ranges,
    split_earliest,
    sweep_groups,
)
from nightledger.reservations.calls import (
    REQUESTED_DATE_COLUMNS,
    STAY_DATE_COLUMNS,
    with_asked_nights,
)
from nightledger.schema import TABLES
from nightledger.sources.scratch import materialize
from nightledger.sources.store import TableStore

ACCEPTED = "accepted"
# Optional index tables for small batches: narrow projections of bookings and payments, stored
# in a different sort order.
ROOM_CALENDAR = "room_calendar"
PAYMENT_IDS = "payment_ids"

_ARGUMENTS = (
    "booking_id",
    "guest_id",
    "hotel_id",
    "room_id",
    "check_in",
    "check_out",
    "num_guests",
    "amount",
)
# The argument used as each table's lookup key. A new booking's ID is also its payment's key.
_KEY_ARGUMENTS = {
    "bookings": "booking_id",
    "payments": "booking_id",
    "guests": "guest_id",
    "hotels": "hotel_id",
    "rooms": "room_id",
}
_PENDING_COLUMNS = [
    "request_seq",
    "booking_id",
    "room_id",
    *REQUESTED_DATE_COLUMNS,
    "released_at",
    "eligible",
    "lane",
]
_MAX_REQUEST_SEQ = 2**63 - 1

# Sweep verdict codes. A refused call has no room conflict but fails another check.
_ADMITTED, _BLOCKED, _REFUSED, _UNDECIDED = range(4)


def decide_book_calls(
    book_calls: DataFrame,
    cancel_calls: DataFrame | None,
    tables: TableStore,
    rows_per_sweep: int = ROWS_PER_SWEEP,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add an ``outcome`` to each distinct booking call, accounting for interleaved cancel calls.

    Outcomes, in order of precedence, are ``missing`` (null argument), ``conflict`` (room already
    booked), ``invalid`` (dates, amount or party size), ``duplicate`` (ID already in use),
    ``unknown`` (guest, hotel or room not found) and ``accepted``.

    If the bookings matching the calls' IDs have already been looked up, pass them as ``stored``.
    """
    validated = materialize(
        _with_validation_flags(book_calls, cancel_calls, tables, stored)
    )
    candidates = validated.filter("NOT missing AND NOT room_taken").withColumn(
        "eligible", expr("NOT (invalid OR id_stored OR unknown)")
    )
    verdicts = _decide_in_order(
        _with_release_seq(candidates, cancel_calls), rows_per_sweep
    )
    blocked = verdicts.filter(col("verdict") == _BLOCKED).select("request_seq")
    admitted = verdicts.filter(col("verdict") == _ADMITTED).select(
        "booking_id", col("request_seq").alias("id_taken_at")
    )
    outcome = (
        when(col("missing"), "missing")
        .when(col("room_taken") | col("blocked"), "conflict")
        .when(col("invalid"), "invalid")
        .when(col("id_stored") | (col("id_taken_at") < col("request_seq")), "duplicate")
        .when(col("unknown"), "unknown")
        .otherwise(ACCEPTED)
    )
    return (
        with_match(validated, blocked, "blocked")
        .join(admitted, "booking_id", "left")
        .select(*book_calls.columns, outcome.alias("outcome"))
    )


def _get_stored_stays(
    book_calls: DataFrame, cancel_calls: DataFrame | None, tables: TableStore
) -> DataFrame:
    """Return stored stays by room and date range, with the sequence number that releases them.

    Most stored bookings fall outside a room's requested date range and are filtered out first.
    """
    requested_ranges = book_calls.groupBy("room_id").agg(
        F.min("asked_from").alias("asked_from"),
        F.max("asked_until").alias("asked_until"),
    )
    overlaps_range = expr("check_in_date < asked_until AND asked_from < check_out_date")
    calendar_table = ROOM_CALENDAR if ROOM_CALENDAR in tables else "bookings"
    scan_filter = tables.scan_filter(calendar_table, book_calls.select("room_id"))

    def filter_overlapping_stays(df: DataFrame) -> DataFrame:
        return splittable_join(
            df.filter(scan_filter),
            requested_ranges,
            ["room_id"],
            "left_semi",
            overlaps_range,
        )

    stays = tables.narrowed(calendar_table, filter_overlapping_stays).filter(
        ~is_cancelled()
    )
    released_at = lit(_MAX_REQUEST_SEQ)
    if cancel_calls is not None:
        first_cancels = cancel_calls.groupBy("booking_id").agg(
            F.min("request_seq").alias("cancel_seq")
        )
        stays = stays.join(first_cancels, "booking_id", "left")
        released_at = coalesce("cancel_seq", released_at)
    return stays.groupBy("room_id", *STAY_DATE_COLUMNS).agg(
        F.max(released_at).alias("held_until")
    )


def _check_ids_exist(
    book_calls: DataFrame, tables: TableStore, stored: DataFrame | None
) -> DataFrame:
    """Return an ``in_<table>`` existence flag per call for each table in ``_KEY_ARGUMENTS``."""
    existing_id_dfs, stack_args, flags = [], [], []
    for table_no, (table, argument) in enumerate(_KEY_ARGUMENTS.items()):
        key = TABLES[table].key
        lookup_table = (
            PAYMENT_IDS if table == "payments" and PAYMENT_IDS in tables else table
        )
        if table == "bookings" and stored is not None:
            matches = stored
        else:
            matches = tables.lookup(
                lookup_table, book_calls.select(col(argument).alias(key))
            )
        existing_id_dfs.append(
            matches.selectExpr(f"{table_no} AS table_no", f"{key} AS id")
        )
        stack_args.append(f"{table_no}, {argument}")
        flags.append(expr(f"bool_or(table_no = {table_no}) AS in_{table}"))
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (table_no, id)"
    return (
        book_calls.selectExpr("request_seq", stack_expr)
        .join(union_all(existing_id_dfs), ["table_no", "id"])
        .groupBy("request_seq")
        .agg(*flags)
    )


def _with_validation_flags(
    book_calls: DataFrame,
    cancel_calls: DataFrame | None,
    tables: TableStore,
    stored: DataFrame | None,
) -> DataFrame:
    """Add the flags ``missing``, ``room_taken``, ``invalid``, ``id_stored`` and ``unknown``."""
    calls = with_asked_nights(book_calls)
    stored_stays = _get_stored_stays(calls, cancel_calls, tables)
    max_held_until = F.max("held_until").alias("held_until")
    any_null = " OR ".join(f"{argument} IS NULL" for argument in _ARGUMENTS)
    return (
        with_overlap_totals(
            calls,
            stored_stays,
            "room_id",
            REQUESTED_DATE_COLUMNS,
            STAY_DATE_COLUMNS,
            max_held_until,
        )
        .join(_check_ids_exist(book_calls, tables, stored), "request_seq", "left")
        .selectExpr(
            *book_calls.columns,
            *REQUESTED_DATE_COLUMNS,
            f"{any_null} AS missing",
            "(held_until > request_seq) IS TRUE AS room_taken",
            "check_out <= check_in OR amount < 0"
            " OR try_cast(num_guests AS smallint) IS NULL AS invalid",
            "(in_bookings OR in_payments) IS TRUE AS id_stored",
            "(in_guests AND in_hotels AND in_rooms) IS NOT TRUE AS unknown",
        )
    )


def _with_release_seq(calls: DataFrame, cancel_calls: DataFrame | None) -> DataFrame:
    """Add ``released_at`` and ``lane``, and select ``_PENDING_COLUMNS``.

    ``released_at`` is the sequence number of the next cancel call for the same booking ID, or
    ``_MAX_REQUEST_SEQ`` if there is none.
    """
    defaults = {"released_at": lit(_MAX_REQUEST_SEQ), "lane": col("room_id")}
    calls = calls.withColumns(defaults).select(_PENDING_COLUMNS)
    if cancel_calls is None:
        return calls
    releases = cancel_calls.filter(col("booking_id").isNotNull()).select(
        "booking_id", "request_seq", col("request_seq").alias("released_at")
    )
    latest_first = [bitwise_not("request_seq")]
    calls_by_booking = ordered_groups(
        union_all([calls, releases]), "booking_id", latest_first
    )
    return materialize(
        calls_by_booking.measure(released_at=running_min(col("released_at")))
        .rows.filter(col("room_id").isNotNull())
        .select(_PENDING_COLUMNS)
    )


def _decide_independent_calls(calls: DataFrame) -> DataFrame:
    """Decide the calls that neither depend on nor block another call; mark the rest undecided."""
    calls_by_range = calls.groupBy("room_id", *REQUESTED_DATE_COLUMNS).agg(
        count("*"), bool_or("eligible")
    )
    calls_by_range = calls_by_range.toDF(
        "room_id", *STAY_DATE_COLUMNS, "calls", "claimed"
    )
    duplicate_ids = (
        calls.filter("eligible").groupBy("booking_id").count().filter("count > 1")
    )
    is_contested = ((F.sum("calls") > 1) & bool_or("claimed")).alias("is_contested")
    verdict = (
        when(col("is_contested") | col("id_shared"), _UNDECIDED)
        .when(col("eligible"), _ADMITTED)
        .otherwise(_REFUSED)
    )
    return (
        with_overlap_totals(
            calls,
            calls_by_range,
            "room_id",
            REQUESTED_DATE_COLUMNS,
            STAY_DATE_COLUMNS,
            is_contested,
        )
        .transform(with_match, duplicate_ids.select("booking_id"), "id_shared")
        .select(*_PENDING_COLUMNS, verdict.alias("verdict"))
    )


def _merge_connected_partitions(pending: DataFrame) -> DataFrame:
    """Merge partitions whose eligible calls share a booking ID."""
    claims = pending.filter("eligible").select("booking_id", "lane")
    min_partitions = claims.groupBy("booking_id").agg(F.min("lane").alias("lowest"))
    components = connected_components(
        splittable_join(claims, min_partitions, ["booking_id"]), "lane", "lowest"
    )
    return (
        splittable_join(pending, components.toDF("lane", "merged"), ["lane"], "left")
        .withColumn("lane", coalesce("merged", "lane"))
        .select(_PENDING_COLUMNS)
    )


def _decide_in_order(calls: DataFrame, rows_per_sweep: int) -> DataFrame:
    """Sweep until all calls are decided and return the union of the verdicts from every pass."""
    is_undecided = col("verdict") == _UNDECIDED
    verdicts = [materialize(_decide_independent_calls(calls))]
    pending = verdicts[0].filter(is_undecided).select(_PENDING_COLUMNS)
    needs_merge = True
    while True:
        batch, deferred = split_earliest(
            pending, ["lane"], ["request_seq"], rows_per_sweep
        )
        flagged_batch = _with_id_dependency_flag(batch, pending)
        batch_verdicts = materialize(
            sweep_groups(
                flagged_batch, ["lane"], ["request_seq"], _sweep_partition, "verdict"
            )
        )
        verdicts.append(batch_verdicts)
        admitted = batch_verdicts.filter(col("verdict") == _ADMITTED)
        undecided = batch_verdicts.filter(is_undecided)
        if deferred is not None:
            deferred_verdicts = materialize(
                _prefilter_deferred_calls(deferred, admitted, undecided)
            )
            verdicts.append(deferred_verdicts)
            undecided = union_all([undecided, deferred_verdicts.filter(is_undecided)])
        if undecided.isEmpty():
            return union_all(verdicts)
        pending = materialize(
            with_match(undecided, admitted.select("booking_id"), "id_taken")
            .withColumn("eligible", col("eligible") & ~col("id_taken"))
            .select(_PENDING_COLUMNS)
        )
        if needs_merge:
            pending = materialize(_merge_connected_partitions(pending))
            needs_merge = False


def _with_id_dependency_flag(batch: DataFrame, pending: DataFrame) -> DataFrame:
    """Add ``awaits_id``: whether the ID spans partitions and an earlier call could claim it."""
    cross_partition_ids = (
        pending.filter("eligible")
        .groupBy("booking_id")
        .agg(
            F.min("request_seq").alias("first_claim"),
            (F.min("lane") < F.max("lane")).alias("spans_lanes"),
        )
        .filter("spans_lanes")
    )
    return splittable_join(
        batch, cross_partition_ids, ["booking_id"], "left"
    ).selectExpr(*_PENDING_COLUMNS, "(first_claim < request_seq) IS TRUE AS awaits_id")


def _sweep_partition(calls: list) -> Iterator[int]:
    """Yield a verdict for each call in one partition. Calls must be sorted by ``request_seq``."""
    held_until, admitted_ids = {}, set()
    undecided_nights, undecided_ids = set(), set()
    for call, slots in zip(
        calls, compress_stay_ranges([(c.asked_from, c.asked_until) for c in calls])
    ):
        seq, nights = call.request_seq, [(call.room_id, slot) for slot in slots]
        is_eligible = call.eligible and call.booking_id not in admitted_ids
        has_id_dependency = is_eligible and (
            call.awaits_id or call.booking_id in undecided_ids
        )
        if any(held_until.get(night, seq) > seq for night in nights):
            yield _BLOCKED
        elif has_id_dependency or not undecided_nights.isdisjoint(nights):
            if is_eligible:
                undecided_nights.update(nights)
                undecided_ids.add(call.booking_id)
            yield _UNDECIDED
        elif is_eligible:
            held_until.update(dict.fromkeys(nights, call.released_at))
            admitted_ids.add(call.booking_id)
            yield _ADMITTED
        else:
            yield _REFUSED


def _prefilter_deferred_calls(
    deferred: DataFrame, admitted: DataFrame, undecided: DataFrame
) -> DataFrame:
    """Decide the deferred calls from large partitions that can be resolved without a sweep.

    A call is blocked if a newly admitted stay still holds one of its nights. An ineligible call
    is refused once no earlier call can still claim its nights.
    """
    competing_calls = union_all([undecided, deferred]).filter("eligible")
    claims = union_all(
        [
            admitted.select(
                "room_id",
                *REQUESTED_DATE_COLUMNS,
                col("released_at").alias("held_until"),
            ),
            competing_calls.select(
                "room_id",
                *REQUESTED_DATE_COLUMNS,
                col("request_seq").alias("first_rival"),
            ),
        ]
    ).withColumnsRenamed(dict(zip(REQUESTED_DATE_COLUMNS, STAY_DATE_COLUMNS)))
    agg_exprs = F.max("held_until").alias("held_until"), F.min("first_rival").alias(
        "first_rival"
    )
    claims_by_range = claims.groupBy("room_id", *STAY_DATE_COLUMNS).agg(*agg_exprs)
    verdict = (
        when(col("held_until") > col("request_seq"), _BLOCKED)
        .when(col("eligible") | (col("first_rival") < col("request_seq")), _UNDECIDED)
        .otherwise(_REFUSED)
    )
    return with_overlap_totals(
        deferred,
        claims_by_range,
        "room_id",
        REQUESTED_DATE_COLUMNS,
        STAY_DATE_COLUMNS,
        *agg_exprs,
    ).select(*_PENDING_COLUMNS, verdict.alias("verdict"))
