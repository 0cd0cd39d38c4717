SELECT hotel_id,
    CASE WHEN age > 90 THEN 'over_90' WHEN age > 60 THEN '61_to_90'
        WHEN age > 30 THEN '31_to_60' ELSE 'up_to_30' END AS age_band,
    count(*) AS payment_count, count(DISTINCT booking_id) AS booking_count,
    sum(amount)::DECIMAL(18, 2) AS pending_amount, min(payment_date) AS oldest_payment_date
FROM (SELECT *, DATE '2025-12-31' - payment_date AS age FROM payments)
JOIN bookings USING (booking_id)
WHERE payment_status = 'pending' AND booking_status != 'cancelled'
GROUP BY ALL
