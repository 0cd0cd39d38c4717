SELECT hotel_id, name, count(*) AS low_rating_count
FROM reviews JOIN bookings USING (booking_id) JOIN hotels USING (hotel_id)
WHERE rating < 3
GROUP BY ALL
ORDER BY 3 DESC, 1
LIMIT 10
