SELECT hotel_id, name, count(*) AS total_bookings,
    count_if(booking_status = 'cancelled')::BIGINT AS cancelled_bookings,
    round((100000 * cancelled_bookings // nullif(total_bookings, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS cancellation_rate_pct
FROM bookings JOIN hotels USING (hotel_id)
GROUP BY hotel_id, name
ORDER BY 5 DESC, 1
