SELECT booking_id, booking_status = 'cancelled' AS cancelled, year(check_in_date) < 2025 AS is_history
FROM bookings
