SELECT guest_id, full_name, total_bookings
FROM (SELECT guest_id, count(*) AS total_bookings FROM bookings GROUP BY ALL)
JOIN guests USING (guest_id)
WHERE total_bookings > 3
ORDER BY 3 DESC, 1
