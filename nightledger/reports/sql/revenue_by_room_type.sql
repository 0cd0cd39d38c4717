WITH
-- include paid_bookings
SELECT name AS hotel_name, type_name, sum(amount)::DECIMAL(18, 2) AS revenue
FROM (SELECT room_id, amount FROM paid)
JOIN rooms USING (room_id)
JOIN hotels USING (hotel_id)
JOIN room_types USING (room_type_id)
GROUP BY ALL
ORDER BY 1, 3 DESC, 2
