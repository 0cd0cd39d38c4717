SELECT booking_id,
    min(booking_id) OVER (PARTITION BY guest_id, room_id, check_in_date, check_out_date) AS original_booking_id,
    guest_id, room_id, check_in_date, check_out_date
FROM bookings
WHERE booking_status != 'cancelled'
QUALIFY booking_id != original_booking_id
