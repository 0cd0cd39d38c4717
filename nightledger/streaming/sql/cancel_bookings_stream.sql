WITH
-- include paid_bookings
SELECT payment_id, booking_id, hotel_id, amount, payment_method
FROM paid
WHERE booking_id IN (SELECT booking_id FROM booking_requests WHERE call_type = 'cancel')
