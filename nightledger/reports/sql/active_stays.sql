-- Common table: the bookings that are not cancelled, with their length.
stays AS (
    SELECT *, date_diff('day', check_in_date, check_out_date) AS nights
    FROM bookings
    WHERE booking_status != 'cancelled'
)
