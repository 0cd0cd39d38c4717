SELECT star_rating, count(*) AS staff_count, sum(handled)::BIGINT AS total_bookings,
    round((1000 * total_bookings // nullif(staff_count, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS bookings_per_staff
FROM (SELECT hotel_id, count(*) AS handled FROM bookings GROUP BY ALL)
JOIN staff USING (hotel_id)
JOIN hotels USING (hotel_id)
GROUP BY star_rating
ORDER BY 1 NULLS LAST
