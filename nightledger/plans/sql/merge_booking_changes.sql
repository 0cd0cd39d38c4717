SELECT * FROM (
    SELECT *, NULL::BIGINT AS last_seq FROM bookings
    UNION ALL
    SELECT booking_id, guest_id, hotel_id, room_id, booking_date, check_in_date, check_out_date,
        num_guests, new_status, seq
    FROM booking_changes
)
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY last_seq DESC NULLS LAST) = 1
