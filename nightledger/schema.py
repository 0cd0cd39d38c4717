"""The data model: nine stored tables with their constraints, and three feeds."""

from __future__ import annotations

from dataclasses import dataclass

AMOUNT_TYPE = "decimal(10,2)"
NO_COMMENT = "No comment provided"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. A null value can only violate ``required``.

    ``default`` is CSV text, and ``parent`` names the table referenced by a foreign key. A date
    must be at least ``min_days`` after the date in the column named by ``follows``.
    """

    name: str
    type: str
    max_length: int | None = None
    required: bool = True
    default: str | None = None
    parent: str | None = None
    unique: bool = False
    minimum: float | None = None
    maximum: float | None = None
    allowed: tuple[str, ...] | None = None
    follows: str | None = None
    min_days: int = 0

    @property
    def has_row_rule(self) -> bool:
        return any(
            rule is not None
            for rule in (self.minimum, self.maximum, self.allowed, self.follows)
        )


@dataclass(frozen=True)
class Table:
    """A stored table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def unique_columns(self) -> list[str]:
        return [self.key, *(field.name for field in self.fields if field.unique)]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


# Allowed values for the status and category columns.
ROOM_STATUSES = ("available", "occupied", "maintenance")
STAFF_ROLES = ("manager", "receptionist", "housekeeping", "concierge")
BOOKING_STATUSES = ("confirmed", "cancelled", "completed")
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "cash")
PAYMENT_STATUSES = ("paid", "pending", "refunded")

# The column types, length limits, defaults and ranges of the platform's tables.
HOTELS = Table(
    "hotels",
    (
        Field("hotel_id", "bigint"),
        Field("name", "string", 100),
        Field("city", "string", 50),
        Field("state", "string", 50),
        Field("country", "string", 50, default="USA"),
        Field("star_rating", "smallint", required=False, minimum=1, maximum=5),
        Field("total_rooms", "int", default="0"),
    ),
)
GUESTS = Table(
    "guests",
    (
        Field("guest_id", "bigint"),
        Field("full_name", "string", 100),
        Field("email", "string", 100, required=False, unique=True),
        Field("phone", "string", 20, required=False),
        Field("city", "string", 50, required=False),
        Field("state", "string", 50, required=False),
        Field("country", "string", 50, required=False, default="USA"),
        Field("signup_date", "date"),
    ),
)
ROOM_TYPES = Table(
    "room_types",
    (
        Field("room_type_id", "bigint"),
        Field("hotel_id", "bigint", parent="hotels"),
        Field("type_name", "string", 50),
        Field("base_price", AMOUNT_TYPE, minimum=0),
        Field("max_occupancy", "smallint", default="2"),
    ),
)
ROOMS = Table(
    "rooms",
    (
        Field("room_id", "bigint"),
        Field("hotel_id", "bigint", parent="hotels"),
        Field("room_type_id", "bigint", parent="room_types"),
        Field("room_number", "string", 10),
        Field("floor", "smallint", required=False),
        Field("status", "string", 20, default="available", allowed=ROOM_STATUSES),
    ),
)
STAFF = Table(
    "staff",
    (
        Field("staff_id", "bigint"),
        Field("hotel_id", "bigint", parent="hotels"),
        Field("name", "string", 100),
        Field("role", "string", 30, allowed=STAFF_ROLES),
        Field("hire_date", "date"),
    ),
)
SEASONAL_PRICING = Table(
    "seasonal_pricing",
    (
        Field("pricing_id", "bigint"),
        Field("room_type_id", "bigint", parent="room_types"),
        Field("season_name", "string", 30),
        Field("start_date", "date"),
        Field("end_date", "date", follows="start_date"),
        Field("price_multiplier", "decimal(4,2)", default="1.00", minimum=0.01),
    ),
)
BOOKINGS = Table(
    "bookings",
    (
        Field("booking_id", "bigint"),
        Field("guest_id", "bigint", parent="guests"),
        Field("hotel_id", "bigint", parent="hotels"),
        Field("room_id", "bigint", parent="rooms"),
        Field("booking_date", "date"),
        Field("check_in_date", "date"),
        Field("check_out_date", "date", follows="check_in_date", min_days=1),
        Field("num_guests", "smallint", default="1"),
        Field(
            "booking_status",
            "string",
            20,
            default="confirmed",
            allowed=BOOKING_STATUSES,
        ),
    ),
)
PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", "bigint"),
        Field("booking_id", "bigint", parent="bookings"),
        Field("payment_date", "date"),
        Field("amount", AMOUNT_TYPE, minimum=0),
        Field("payment_method", "string", 30, allowed=PAYMENT_METHODS),
        Field("payment_status", "string", 20, default="paid", allowed=PAYMENT_STATUSES),
    ),
)
REVIEWS = Table(
    "reviews",
    (
        Field("review_id", "bigint"),
        Field("booking_id", "bigint", parent="bookings"),
        Field("guest_id", "bigint", parent="guests"),
        Field("rating", "smallint", minimum=1, maximum=5),
        Field("review_date", "date"),
        Field("comment", "string", 500, required=False, default=NO_COMMENT),
    ),
)

# In load order: every table comes after the tables it references.
TABLES = {
    table.name: table
    for table in (
        HOTELS,
        GUESTS,
        ROOM_TYPES,
        ROOMS,
        STAFF,
        SEASONAL_PRICING,
        BOOKINGS,
        PAYMENTS,
        REVIEWS,
    )
}

FEEDS = {
    "booking_requests": (
        "request_seq bigint, call_type string, booking_id bigint, guest_id bigint, "
        "hotel_id bigint, room_id bigint, check_in date, check_out date, num_guests int, "
        f"amount {AMOUNT_TYPE}, requested_at timestamp_ntz"
    ),
    "booking_changes": (
        "seq bigint, op string, booking_id bigint, guest_id bigint, hotel_id bigint, "
        "room_id bigint, booking_date date, check_in_date date, check_out_date date, "
        "num_guests smallint, old_status string, new_status string, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "import_lines": (
        "line_id bigint, table_name string, file_name string, header_line string, "
        "declared_rows bigint, csv_line string"
    ),
}


def get_schema_ddl(name: str) -> str:
    """Return the Spark schema of a stored table or feed as a DDL string."""
    return TABLES[name].ddl if name in TABLES else FEEDS[name]
