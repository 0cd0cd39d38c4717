SELECT hotel_id, name,
    round((1000 * sum(rating) // nullif(count(*), 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS avg_rating,
    count(*) AS num_reviews
FROM reviews JOIN bookings USING (booking_id) JOIN hotels USING (hotel_id)
GROUP BY ALL
HAVING num_reviews >= 5
ORDER BY 3 DESC, 1
