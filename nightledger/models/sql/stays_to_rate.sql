SELECT booking_id, count(rating) AS review_count
FROM bookings LEFT JOIN reviews USING (booking_id)
WHERE booking_status = 'completed' AND year(check_out_date) >= 2025
GROUP BY ALL
