SELECT avg(rating) AS mean_rating
FROM reviews JOIN bookings USING (booking_id)
WHERE year(check_out_date) < 2025
