WITH
-- include stay_nights
, takings AS (
    SELECT booking_id, sum(amount)::DOUBLE AS taken
    FROM payments
    WHERE payment_status = 'paid'
    GROUP BY ALL
)
SELECT hotel_id, date_trunc('month', night)::DATE AS stay_month, count(*) AS nights_sold,
    sum(coalesce(taken, 0) / nights) AS earned_revenue,
    earned_revenue / nights_sold AS avg_nightly_rate,
    earned_revenue / nullif(max(total_rooms::BIGINT * day(last_day(night))), 0) AS revenue_per_available_room
FROM stay_nights JOIN hotels USING (hotel_id) LEFT JOIN takings USING (booking_id)
GROUP BY hotel_id, stay_month
