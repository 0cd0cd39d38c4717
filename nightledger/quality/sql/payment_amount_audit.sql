SELECT booking_id, max(base_price * (check_out_date - check_in_date))::DECIMAL(18, 2) AS base_amount,
    sum(amount)::DECIMAL(18, 2) AS billed_amount,
    CASE WHEN billed_amount < round(base_amount * 0.95, 2) THEN 'under'
        WHEN billed_amount > round(base_amount * 1.15, 2) THEN 'over' END AS verdict
FROM payments
JOIN bookings USING (booking_id)
JOIN rooms USING (room_id)
JOIN room_types USING (room_type_id)
GROUP BY booking_id
HAVING verdict IS NOT NULL
