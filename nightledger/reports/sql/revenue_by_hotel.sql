WITH
-- include paid_bookings
SELECT hotel_id, name, sum(amount)::DECIMAL(18, 2) AS total_revenue
FROM paid JOIN hotels USING (hotel_id)
GROUP BY ALL
ORDER BY 3 DESC, 1
