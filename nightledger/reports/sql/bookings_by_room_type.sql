SELECT type_name, count(*) AS times_booked
FROM bookings JOIN rooms USING (room_id) JOIN room_types USING (room_type_id)
GROUP BY ALL
ORDER BY 2 DESC, 1
