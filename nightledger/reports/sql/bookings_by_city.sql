SELECT city, state, count(*) AS total_bookings
FROM bookings JOIN hotels USING (hotel_id)
GROUP BY ALL
ORDER BY 3 DESC, 1, 2
