WITH
-- include active_stays
, booked AS (
    SELECT hotel_id, count(*) AS booking_rows, count_if(booking_status = 'cancelled') AS cancelled
    FROM bookings
    GROUP BY ALL
), stayed AS (
    SELECT hotel_id, count(*) AS stay_rows, sum(nights) AS all_nights FROM stays GROUP BY ALL
), billed AS (
    SELECT hotel_id, count(*) AS payment_rows, sum(payment_date - booking_date) AS all_delays,
        sum(if(payment_status = 'paid', amount, 0)) AS taken
    FROM payments JOIN bookings USING (booking_id)
    GROUP BY ALL
), rated AS (
    SELECT hotel_id, count(*) AS review_rows, sum(rating) AS stars, count_if(rating < 3) AS low
    FROM reviews JOIN bookings USING (booking_id)
    GROUP BY ALL
), employed AS (
    SELECT hotel_id, count(*) AS staff_rows FROM staff GROUP BY ALL
)
SELECT hotel_id, coalesce(booking_rows, 0) AS total_bookings,
    round((100000 * cancelled // nullif(booking_rows, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS cancellation_rate_pct,
    round((1000 * all_nights // nullif(stay_rows, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS avg_nights_stayed,
    coalesce(taken, 0)::DECIMAL(18, 2) AS total_revenue,
    round((1000 * all_delays // nullif(payment_rows, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS avg_payment_delay_days,
    coalesce(review_rows, 0) AS num_reviews,
    CASE WHEN review_rows >= 5 THEN
        round((1000 * stars // nullif(review_rows, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2)
    END AS avg_rating,
    coalesce(low, 0)::BIGINT AS low_rating_count, coalesce(staff_rows, 0) AS staff_count
FROM hotels
LEFT JOIN booked USING (hotel_id)
LEFT JOIN stayed USING (hotel_id)
LEFT JOIN billed USING (hotel_id)
LEFT JOIN rated USING (hotel_id)
LEFT JOIN employed USING (hotel_id)
