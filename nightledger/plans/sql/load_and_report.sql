WITH
-- include loaded_lines
SELECT hotel.key_value AS hotel_id, hotel.texts['name'] AS name,
    sum(try_cast(payment.texts['amount'] AS DECIMAL(18, 2)))::DECIMAL(18, 2) AS total_revenue
FROM loaded_payments payment
JOIN loaded_bookings booking ON booking.key_value = try_cast(payment.texts['booking_id'] AS BIGINT)
JOIN loaded_hotels hotel ON hotel.key_value = try_cast(booking.texts['hotel_id'] AS BIGINT)
WHERE payment.texts['payment_status'] = 'paid'
GROUP BY ALL
ORDER BY 3 DESC, 1
