SELECT DISTINCT hotel_id, check_in_date,
    count(*) OVER (PARTITION BY hotel_id, check_in_date) AS bookings_that_day,
    count(*) OVER (PARTITION BY hotel_id ORDER BY check_in_date) AS running_total_2025
FROM bookings
WHERE year(check_in_date) = 2025
ORDER BY 1, 2
