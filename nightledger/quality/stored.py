"""Audits of the stored tables for errors introduced by bulk loads or out-of-sync exports."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    when,
)

from nightledger.functions.money import to_money
from nightledger.functions.stays import (
    has_nights,
    is_cancelled,
    is_paid,
    lead_days,
    nights,
)
from nightledger.operators.frames import union_all
from nightledger.operators.intervals import overlap_join
from nightledger.operators.joins import splittable_join
from nightledger.reports.facts import (
    REPORT_DATE,
    get_active_bookings,
    get_rooms_with_types,
)
from nightledger.schema import TABLES, Table
from nightledger.sources.tables import Source, create_literal_df, read_table

# Lower and upper bounds for the ratio of the billed amount to base price * nights.
PLAUSIBLE_BILL_RATIO_RANGE = (Decimal("0.95"), Decimal("1.15"))


def _row_constraints(table: Table) -> Iterator[tuple[str, str, str]]:
    """Yield the column, rule kind and SQL violation predicate of each row-level constraint."""
    for field in table.fields:
        name, quoted_name = field.name, f"`{field.name}`"
        if field.required:
            yield name, "required", f"{quoted_name} IS NULL"
        if field.max_length:
            yield name, "length", f"length({quoted_name}) > {field.max_length}"
        if field.minimum is not None:
            exceeds_max = (
                "false" if field.maximum is None else f"{quoted_name} > {field.maximum}"
            )
            yield name, "range", f"{quoted_name} < {field.minimum} OR {exceeds_max}"
        if field.allowed:
            yield name, "domain", f"{quoted_name} NOT IN ({', '.join(map(repr, field.allowed))})"
        if field.follows:
            yield name, "date_order", f"datediff({quoted_name}, {field.follows}) < {field.min_days}"


def _row_violations(table: Table, df: DataFrame) -> DataFrame:
    count_exprs = [
        f"'{column}', '{kind}', count_if({predicate})"
        for column, kind, predicate in _row_constraints(table)
    ]
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(count_exprs)}, {', '.join(count_exprs)}) AS (column_name, rule_kind, violations)",
    )


def _count_duplicates(table: Table, df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{column}' AS column_name",
        "'unique' AS rule_kind",
        f"count({column}) - count(DISTINCT {column}) AS violations",
    )


def stored_constraint_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the stored rows that violate each declared constraint, excluding foreign keys.

    Parquet enforces no constraints, so this validates tables that bypassed the load job. For
    ``unique``, each occurrence of a non-null value after the first counts as a violation.
    """
    results = []
    for name, table in TABLES.items():
        df = read_table(spark, source, name)
        results.append(_row_violations(table, df))
        results += [
            _count_duplicates(table, df, column) for column in table.unique_columns
        ]
    return union_all(results)


def stored_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orphan rows and distinct missing parent ids for each foreign key.

    Each table is scanned once for all its foreign keys. The values are counted per id and then
    matched against all parent keys in a single join.
    """
    foreign_keys = [
        (table, field) for table in TABLES.values() for field in table.foreign_keys
    ]
    parents = list(dict.fromkeys(field.parent for _, field in foreign_keys))

    def read_foreign_keys(name: str) -> DataFrame:
        struct_exprs = (
            f"struct({fk_index} AS link, {parents.index(field.parent)} AS parent, {field.name} AS id)"
            for fk_index, (table, field) in enumerate(foreign_keys)
            if table.name == name
        )
        return read_table(spark, source, name).selectExpr(
            f"inline(array({', '.join(struct_exprs)}))"
        )

    def read_parent_keys(name: str) -> DataFrame:
        return read_table(spark, source, name).selectExpr(
            f"{parents.index(name)} AS parent",
            f"{TABLES[name].key} AS id",
            "true AS found",
        )

    orphan_count = when(col("found").isNull(), col("count"))
    totals = (
        union_all(
            read_foreign_keys(name)
            for name, table in TABLES.items()
            if table.foreign_keys
        )
        .groupBy("link", "parent", "id")
        .count()
        .join(union_all(map(read_parent_keys, parents)), ["parent", "id"], "left")
        .groupBy("link")
        .agg(
            F.sum("count").alias("rows_checked"),
            F.sum(orphan_count).alias("orphan_rows"),
            count(orphan_count).alias("missing_ids"),
        )
    )
    fk_metadata = (
        dict(
            link=fk_index,
            table_name=table.name,
            column_name=field.name,
            parent_table=field.parent,
        )
        for fk_index, (table, field) in enumerate(foreign_keys)
    )
    ddl = "link int, table_name string, column_name string, parent_table string"
    return (
        create_literal_df(spark, fk_metadata, ddl)
        .join(totals, "link", "left")
        .drop("link")
        .fillna(0)
    )


def _find_rule_violations(
    df: DataFrame, id_column: str, rules: Mapping[str, Column]
) -> DataFrame:
    violated_rules = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.select(
        explode(violated_rules).alias("rule_name"), col(id_column).alias("record_id")
    ).filter(col("rule_name").isNotNull())


def business_rule_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find business rule and cross-table consistency violations, one row per record and rule.

    A rule passes if the room or booking it needs is missing; see :func:`stored_reference_audit`.
    """
    bookings = read_table(spark, source, "bookings")
    rooms = read_table(spark, source, "rooms")
    room_hotels = rooms.select("room_id", col("hotel_id").alias("owner_id"))
    reviews = read_table(spark, source, "reviews").withColumnRenamed(
        "guest_id", "author_id"
    )
    paid_payments = read_table(spark, source, "payments").filter(is_paid())
    # Union reviews and payments so they need only one join to bookings.
    reviews_and_payments = union_all([reviews, paid_payments]).withColumn(
        "id", coalesce("review_id", "payment_id")
    )
    is_review = col("review_id").isNotNull()
    hotels = read_table(spark, source, "hotels")
    return union_all(
        [
            _find_rule_violations(
                bookings.join(room_hotels, "room_id", "left"),
                "booking_id",
                {
                    "room_in_other_hotel": col("owner_id") != col("hotel_id"),
                    "booked_after_check_in": lead_days() < 0,
                },
            ),
            _find_rule_violations(
                reviews_and_payments.join(bookings, "booking_id"),
                "id",
                {
                    "cancelled_but_paid": ~is_review & is_cancelled(),
                    "review_not_completed": is_review
                    & (col("booking_status") != "completed"),
                    "review_before_check_out": col("review_date")
                    < col("check_out_date"),
                    "review_by_other_guest": col("author_id") != col("guest_id"),
                },
            ),
            _find_rule_violations(
                hotels.join(
                    rooms.groupBy("hotel_id").count(), "hotel_id", "left"
                ).fillna(0),
                "hotel_id",
                {"room_count_mismatch": col("total_rooms") != col("count")},
            ),
        ]
    )


def payment_amount_audit(
    spark: SparkSession,
    source: Source,
    band: tuple[Decimal, Decimal] = PLAUSIBLE_BILL_RATIO_RANGE,
) -> DataFrame:
    """Find bookings whose total payments, of any status, fall outside the expected range.

    ``band`` gives the lower and upper bounds as multiples of the stay's base amount.
    """
    billed_totals = (
        read_table(spark, source, "payments")
        .groupBy("booking_id")
        .agg(to_money(F.sum("amount")).alias("billed_amount"))
    )
    lower_bound, upper_bound = (
        F.round(col("base_amount") * lit(factor), 2) for factor in band
    )
    billed_amount = col("billed_amount")
    return (
        read_table(spark, source, "bookings")
        .join(get_rooms_with_types(spark, source), "room_id")
        .select(
            "booking_id", to_money(col("base_price") * nights()).alias("base_amount")
        )
        .join(billed_totals, "booking_id")
        .withColumn(
            "verdict",
            when(billed_amount < lower_bound, "under").when(
                billed_amount > upper_bound, "over"
            ),
        )
        .filter(col("verdict").isNotNull())
    )


def double_booked_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of active bookings for the same room that overlap by at least one night.

    Only stays that are close in time are compared, so the cost scales with the number of
    overlaps rather than quadratically with a room's bookings.
    """
    stays = get_active_bookings(spark, source).filter(has_nights())

    def select_with_prefix(prefix: str) -> DataFrame:
        return stays.select(
            "room_id",
            col("booking_id").alias(f"{prefix}_booking_id"),
            col("check_in_date").alias(f"{prefix}_in"),
            col("check_out_date").alias(f"{prefix}_out"),
        )

    pairs = overlap_join(
        select_with_prefix("first"),
        select_with_prefix("second"),
        "room_id",
        ("first_in", "first_out"),
        ("second_in", "second_out"),
    )
    start = greatest("first_in", "second_in")
    end = least("first_out", "second_out")
    return pairs.filter(col("first_booking_id") < col("second_booking_id")).select(
        "room_id",
        "first_booking_id",
        "second_booking_id",
        start.alias("overlap_from"),
        datediff(end, start).cast("bigint").alias("overlap_nights"),
    )


def _find_duplicate_records(
    df: DataFrame, key: str, match_columns: list[str]
) -> DataFrame:
    """Find rows that match a row with a lower ``key`` on ``match_columns``.

    The lowest key in each duplicate group is returned as ``original_<key>``.
    """
    original_key = f"original_{key}"
    duplicate_groups = (
        df.groupBy(match_columns)
        .agg(F.min(key).alias(original_key), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = splittable_join(
        df, duplicate_groups, match_columns, also=col(key) > col(original_key)
    )
    return duplicates.select(key, original_key, *match_columns)


def resubmitted_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find active bookings that duplicate an earlier one's guest, room and dates under a new id."""
    match_columns = ["guest_id", "room_id", "check_in_date", "check_out_date"]
    return _find_duplicate_records(
        get_active_bookings(spark, source), "booking_id", match_columns
    )


def double_charged_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find paid, positive payments matching an earlier one's booking, date, amount and method."""
    charges = read_table(spark, source, "payments").filter(
        is_paid() & (col("amount") > 0)
    )
    match_columns = ["booking_id", "payment_date", "amount", "payment_method"]
    return _find_duplicate_records(charges, "payment_id", match_columns)


def room_status_drift(
    spark: SparkSession, source: Source, night: date = REPORT_DATE
) -> DataFrame:
    """Find rooms whose stored status does not match the booking calendar on ``night``."""
    active_stay_counts = (
        get_active_bookings(spark, source)
        .filter((col("check_in_date") <= night) & (col("check_out_date") > night))
        .groupBy("room_id")
        .agg(count("*").alias("active_stays"))
    )
    calendar_status = (
        when(col("active_stays") > 0, "occupied")
        .when(col("status") == "maintenance", "maintenance")
        .otherwise("available")
    )
    return (
        read_table(spark, source, "rooms")
        .join(active_stay_counts, "room_id", "left")
        .select(
            "room_id",
            "hotel_id",
            col("status").alias("stored_status"),
            calendar_status.alias("calendar_status"),
            coalesce("active_stays", lit(0)).alias("active_stays"),
        )
        .filter(col("stored_status") != col("calendar_status"))
    )
