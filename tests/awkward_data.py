"""Small random edge-case tables that only guarantee unique keys and required columns.

All data is synthetic, including the names, emails, phone numbers and the deliberately corrupted
CSV lines. Values come from narrow ranges so that ties, overlaps, orphaned foreign keys, row
constraint violations and skewed keys covering a third of a table are common.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from nightledger.schema import FEEDS, TABLES, Field, get_schema_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        '"',
        '""',
        'say "hi", twice',
        "back\\",
        '\\"',
        "007",
        "#1",
        "NULL",
    ),
    *("a\nb", "a\r\nb", "a\rb", "\n", "Zoë 😀", "\ufeffmark", "\t", "a\u2028b"),
]
_DIRTY_VALUES = [
    *(
        " 3 ",
        "+4",
        "-1",
        "0",
        "6",
        "1.0",
        "1.",
        ".5",
        "1e2",
        "$5",
        "٣",
        "3\n",
        "\t3",
        "-0.004",
    ),
    *("32767", "32768", "-32769", "2147483648", "9223372036854775808", "0" * 45 + "2"),
    *(
        "99.994",
        "99.995",
        "99999999.995",
        "0.004" + "9" * 50,
        "9" * 45,
        "0.005",
        "-0.005",
    ),
    *(
        "2025-02-30",
        "2024-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        " 2025-01-05 ",
    ),
    *(
        "2025-1-5",
        "2025-01-05T00",
        "9999-12-31",
        "Paid",
        "paid ",
        "😀" * 10,
        "x" * 21,
        "x" * 501,
    ),
]
_ALLOWED_VALUES = {
    "status": ["available", "occupied", "maintenance"],
    "role": ["manager", "concierge"],
    "booking_status": ["confirmed", "cancelled", "completed"],
    "payment_method": ["cash", "paypal"],
    "payment_status": ["paid", "paid", "pending", "refunded"],
}


def to_arrow_table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    columns = [column.split(" ") for column in get_schema_ddl(name).split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **rows: Sequence[Sequence]) -> str:
    """Write all tables and feeds to ``folder``; those not given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in [*TABLES, *FEEDS]:
        pq.write_table(
            to_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = _RandomDataGenerator(seed)
    return write_tables(
        folder,
        **_generate_stored_tables(rng),
        booking_requests=rng.with_repeats(
            [_generate_call(rng, 3 * n) for n in range(500)]
        ),
        booking_changes=rng.with_repeats(
            [_generate_change(rng, 7 * n) for n in range(400)]
        ),
        import_lines=_generate_delivery(rng),
    )


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def skewed_id(self, max_id: int) -> int:
        """Return a random id: 1 a third of the time, and occasionally just above ``max_id``."""
        return (
            1
            if self.random() < 1 / 3
            else self.randint(1, max_id + max(1, max_id // 15))
        )

    def day(self) -> date:
        lookback_days = self.pick(25, 25, 800)
        return date(2025, 12, 31) + timedelta(self.randint(-lookback_days, 60))

    def stay(self) -> tuple[date, date]:
        start = self.day()
        return start, start + timedelta(
            self.pick(1, 1, 1, 2, 2, 2, 3, 3, 4, 7, 35, 0, -2)
        )

    def amount(self) -> Decimal:
        return Decimal(
            self.pick("0.00", "100.00", "100.00", "100.00", "0.01", "33.35", "-100.00")
        )

    def moment(self) -> datetime:
        return datetime(2026, 3, 7) + timedelta(
            hours=self.pick(0, 12, 24, 26.5, 48, 72), seconds=self.pick(0, 0, 1)
        )

    def status(self) -> str:
        return self.pick(
            "confirmed", "confirmed", "completed", "cancelled", "Cancelled"
        )

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def _generate_stored_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    pick, skewed_id = rng.pick, rng.skewed_id
    table_specs = {
        "hotels": (
            12,
            lambda: (
                pick("Alder Inn", "alder inn", 'The "Oak", Annex', "Élan"),
                pick("Aston", "Brill"),
                pick("North", "North", "north"),
                pick("USA", "Arden"),
                pick(None, 2, 5),
                pick(0, 1, 2, 2_000_000_000, -3),
            ),
        ),
        "guests": (
            90,
            lambda: (
                pick("Ana Vale", " Bo  Reed ", "李 明"),
                pick(
                    None,
                    "",
                    " ",
                    *(f"{a}{rng.randint(1, 25)}@x.example " for a in "aAÄä"),
                ),
                pick(
                    None,
                    "none",
                    "000",
                    f"+0 {rng.randint(1, 20)}",
                    f"0-{rng.randint(1, 20)}",
                ),
                pick(None, "Aston"),
                pick(None, "North"),
                pick(None, "USA", "USA", "usa"),
                rng.day(),
            ),
        ),
        "room_types": (
            6,
            lambda: (
                skewed_id(12),
                pick("Suite", "suite", "Twin "),
                rng.amount(),
                pick(1, 2, 4),
            ),
        ),
        "rooms": (
            45,
            lambda: (
                skewed_id(4),
                skewed_id(6),
                pick("007", "12"),
                pick(None, 1),
                pick("available", "occupied", "maintenance", "closed"),
            ),
        ),
        "staff": (
            20,
            lambda: (skewed_id(12), "Cy Moor", pick("manager", "cook"), rng.day()),
        ),
        "seasonal_pricing": (
            60,
            lambda: (
                skewed_id(6),
                pick("Peak", "Peak", "peak", "Holiday"),
                *rng.stay(),
                Decimal(pick("0.65", "1.00", "1.35", "2.50", "0.00")),
            ),
        ),
        "bookings": (
            400,
            lambda: (
                skewed_id(90),
                skewed_id(12),
                skewed_id(45),
                rng.day(),
                *rng.stay(),
                pick(1, 2, 5),
                rng.status(),
            ),
        ),
        "payments": (
            410,
            lambda: (
                skewed_id(420),
                rng.day(),
                rng.amount(),
                pick("cash", "paypal"),
                pick("paid", "paid", "paid", "pending", "refunded", "Paid"),
            ),
        ),
        "reviews": (
            150,
            lambda: (
                skewed_id(400),
                skewed_id(90),
                rng.randint(0, 6),
                rng.day(),
                pick(
                    None,
                    "Cold shower. Stale bread!",
                    "Noisy corridor",
                    rng.choice(EDGE_CASE_TEXTS),
                ),
            ),
        ),
    }
    return {
        name: [
            (key, *generate_row())
            for key in rng.sample(range(1, row_count + 1), row_count)
        ]
        for name, (row_count, generate_row) in table_specs.items()
    }


def _generate_call(rng: _RandomDataGenerator, seq: int) -> tuple:
    booking_id = rng.pick(
        rng.randint(1, 450), *(rng.randint(401, 520) for _ in range(3))
    )
    if rng.random() < 0.3:
        return (
            seq,
            "cancel",
            rng.pick(None, *[booking_id] * 20),
            *[None] * 7,
            rng.moment(),
        )
    arguments = [
        booking_id,
        rng.skewed_id(90),
        rng.skewed_id(12),
        rng.skewed_id(45),
        *rng.stay(),
        rng.pick(*[1, 2, 3] * 6, 0, 32767, 32768, -32769),
        rng.amount(),
    ]
    return (
        seq,
        "book",
        *(None if rng.random() < 0.01 else v for v in arguments),
        rng.moment(),
    )


def _generate_change(rng: _RandomDataGenerator, seq: int) -> tuple:
    return (
        seq,
        rng.pick("INSERT", "UPDATE", "UPDATE", "update"),
        370 + rng.skewed_id(60),
        rng.skewed_id(90),
        rng.skewed_id(30),
        rng.skewed_id(45),
        rng.day(),
        *rng.stay(),
        2,
        rng.pick(None, rng.status(), rng.status()),
        rng.status(),
        rng.moment(),
        rng.moment(),
    )


def _generate_csv_value(rng: _RandomDataGenerator, field: Field) -> str | None:
    if rng.random() < 0.05:
        return rng.pick(
            None, rng.choice(EDGE_CASE_TEXTS), *rng.choices(_DIRTY_VALUES, k=3)
        )
    if field.type == "bigint":
        return str(rng.randint(1, 60))
    if field.type == "date":
        return str(rng.day())
    if field.type == "string":
        return rng.choice(
            _ALLOWED_VALUES.get(field.name, [f"text {rng.randint(1, 150)}"])
        )
    return str(rng.randint(1, 5))


def _generate_csv_line(rng: _RandomDataGenerator, fields: list[Field]) -> str:
    def encode(value: str | None) -> str:
        if value is None:
            return ""
        if value and not set(value) & set(',"\r\n') and rng.random() < 0.9:
            return value
        return '"' + value.replace('"', '""') + '"'

    line = ",".join(encode(_generate_csv_value(rng, field)) for field in fields)
    if rng.random() < 0.08:
        offset = rng.randint(0, len(line))
        return rng.pick(
            "",
            line[:offset],
            line + "\n",
            line[:offset] + rng.choice('",\r') + line[offset:],
        )
    return line


def _generate_delivery(rng: _RandomDataGenerator) -> list[tuple]:
    lines = [("Hotels", "stray.csv", "hotel_id", 1, "1")]
    for table in TABLES.values():
        schema_fields = list(table.fields)
        layouts = [
            (150, schema_fields),
            (60, [*reversed(schema_fields), Field("note", "string"), schema_fields[0]]),
            (60, [field for field in schema_fields if field.default is None]),
            (3, schema_fields[1:]),
            (1, schema_fields),
            (2, schema_fields),
        ]
        for file_index, (row_count, fields) in enumerate(layouts):
            header = ",".join(field.name for field in fields)
            expected_count = rng.pick(None, row_count + 1, *[row_count] * 10)
            lines += [
                (
                    table.name,
                    f"part{file_index}.csv",
                    header,
                    expected_count,
                    _generate_csv_line(rng, fields),
                )
                for _ in range(row_count)
            ]
    return [(line_id, *line) for line_id, line in enumerate(rng.with_repeats(lines))]
