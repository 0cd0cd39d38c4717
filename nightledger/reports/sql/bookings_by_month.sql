SELECT make_date(year(check_in_date), month(check_in_date), 1) AS booking_month,
    count(*) AS total_bookings
FROM bookings
GROUP BY ALL
ORDER BY 1
