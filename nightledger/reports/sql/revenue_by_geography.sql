WITH
-- include paid_bookings
SELECT year(payment_date) AS revenue_year,
    ['city', 'state', 'country', 'all'][1 + bit_count(grouping(country, state, city))] AS geo_level,
    country, state, city, sum(amount)::DECIMAL(18, 2) AS revenue,
    count(DISTINCT booking_id) AS paid_bookings, count(DISTINCT guest_id) AS paying_guests
FROM paid JOIN hotels USING (hotel_id)
GROUP BY revenue_year, ROLLUP (country, state, city)
