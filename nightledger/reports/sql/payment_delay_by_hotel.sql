SELECT hotel_id, name,
    round((1000 * sum(payment_date - booking_date) // nullif(count(*), 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS avg_payment_delay_days
FROM payments JOIN bookings USING (booking_id) JOIN hotels USING (hotel_id)
GROUP BY ALL
ORDER BY 3 DESC, 1
