"""Row-by-row reference implementation of the reservation rules, favouring clarity over speed."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from tests.support import read_records


class SequentialDesk:
    """Replay booking requests of the given types, in order, against a directory of tables."""

    def __init__(self, tables_dir: str, *call_types: str) -> None:
        def load_by_primary_key(table_name: str) -> dict:
            return {
                next(iter(row.values())): row
                for row in read_records(tables_dir, table_name)
            }

        self.bookings = load_by_primary_key("bookings")
        self.payments = load_by_primary_key("payments")
        self.rooms = load_by_primary_key("rooms")
        self.guests = load_by_primary_key("guests")
        self.hotels = load_by_primary_key("hotels")
        self.bookings_of = defaultdict(list)
        self.payments_of = defaultdict(list)
        for booking in self.bookings.values():
            self.bookings_of[booking["room_id"]].append(booking)
        for payment in self.payments.values():
            self.payments_of[payment["booking_id"]].append(payment)

        requests = load_by_primary_key("booking_requests")
        self.log = [
            requests[seq]
            for seq in sorted(requests)
            if requests[seq]["call_type"] in call_types
        ]
        for request in self.log:
            handler = self._book if request["call_type"] == "book" else self._cancel
            request["outcome"], request["amount_refunded"] = handler(request)

    def total(self, booking_id: int, status: str) -> Decimal:
        payments = self.payments_of[booking_id]
        return sum(
            (p["amount"] for p in payments if p["payment_status"] == status), Decimal(0)
        )

    def _refusal(self, request: dict) -> str | None:
        if None in request.values():
            return "missing"
        start, end = sorted([request["check_in"], request["check_out"]])
        end = max(end, start + timedelta(1))
        for booking in self.bookings_of[request["room_id"]]:
            overlaps = (
                booking["check_in_date"] < end and booking["check_out_date"] > start
            )
            if overlaps and booking["booking_status"] != "cancelled":
                return "conflict"
        fits_smallint = -32768 <= request["num_guests"] <= 32767
        if (
            request["check_out"] <= request["check_in"]
            or request["amount"] < 0
            or not fits_smallint
        ):
            return "invalid"
        if (
            request["booking_id"] in self.bookings
            or request["booking_id"] in self.payments
        ):
            return "duplicate"
        referenced_tables = {
            "guest_id": self.guests,
            "hotel_id": self.hotels,
            "room_id": self.rooms,
        }
        return (
            None
            if all(request[key] in ids for key, ids in referenced_tables.items())
            else "unknown"
        )

    def _book(self, request: dict) -> tuple[str, Decimal]:
        if rejection_reason := self._refusal(request):
            return rejection_reason, Decimal(0)
        new_id = request["booking_id"]
        request_date = request["requested_at"].date()
        self.bookings[new_id] = {
            **{
                key: request[key]
                for key in ("booking_id", "guest_id", "hotel_id", "room_id")
            },
            "booking_date": request_date,
            "check_in_date": request["check_in"],
            "check_out_date": request["check_out"],
            "num_guests": request["num_guests"],
            "booking_status": "confirmed",
        }
        self.payments[new_id] = {
            "payment_id": new_id,
            "booking_id": new_id,
            "payment_date": request_date,
            "amount": request["amount"],
            "payment_method": "credit_card",
            "payment_status": "paid",
        }
        self.bookings_of[request["room_id"]].append(self.bookings[new_id])
        self.payments_of[new_id].append(self.payments[new_id])
        self.rooms[request["room_id"]]["status"] = "occupied"
        return "accepted", Decimal(0)

    def _cancel(self, request: dict) -> tuple[str, Decimal]:
        booking = self.bookings.get(request["booking_id"])
        if booking is None:
            return "ignored", Decimal(0)
        refund_amount = self.total(request["booking_id"], "paid")
        for payment in self.payments_of[request["booking_id"]]:
            if payment["payment_status"] == "paid":
                payment["payment_status"] = "refunded"
        if booking["booking_status"] == "cancelled":
            return "repeat", refund_amount
        booking["booking_status"] = "cancelled"
        if booking["room_id"] in self.rooms:
            self.rooms[booking["room_id"]]["status"] = "available"
        return "cancelled", refund_amount


def compute_expected_relocations(tables_dir: str) -> list[tuple]:
    rooms = read_records(tables_dir, "rooms")
    group_key_by_room = {
        room["room_id"]: (room["hotel_id"], room["room_type_id"]) for room in rooms
    }
    booked_nights = defaultdict(set)

    def try_assign_room(booking: dict, room_id: int) -> bool:
        nights = range(
            booking["check_in_date"].toordinal(), booking["check_out_date"].toordinal()
        )
        is_available = booked_nights[room_id].isdisjoint(nights)
        if is_available:
            booked_nights[room_id].update(nights)
        return is_available

    sorted_bookings = sorted(
        read_records(tables_dir, "bookings"),
        key=lambda b: (b["booking_date"], b["booking_id"]),
    )
    active_bookings = [
        b
        for b in sorted_bookings
        if b["booking_status"] != "cancelled" and b["room_id"] in group_key_by_room
    ]
    result = []
    for booking in [b for b in active_bookings if not try_assign_room(b, b["room_id"])]:
        candidate_rooms = sorted(
            room
            for room, key in group_key_by_room.items()
            if key == group_key_by_room[booking["room_id"]]
        )
        new_room = next(
            (room for room in candidate_rooms if try_assign_room(booking, room)), None
        )
        outcome = "unplaced" if new_room is None else "moved"
        result.append((booking["booking_id"], booking["room_id"], outcome, new_room))
    return result
