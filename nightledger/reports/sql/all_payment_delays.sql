SELECT hotel_id, list(payment_date - booking_date) AS delays
FROM payments JOIN bookings USING (booking_id) JOIN hotels USING (hotel_id)
GROUP BY hotel_id
