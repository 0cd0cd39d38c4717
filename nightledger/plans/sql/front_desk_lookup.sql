SELECT b.booking_id, b.hotel_id, b.guest_id, b.room_id,
    CASE DATE '2025-12-31' WHEN check_in_date THEN 'arrival' WHEN check_out_date THEN 'departure'
        ELSE 'staying' END AS movement,
    r.room_number, r.status AS room_status,
    coalesce(sum(amount) FILTER (payment_status = 'paid'), 0)::DECIMAL(18, 2) AS paid_amount,
    coalesce(sum(amount) FILTER (payment_status = 'pending'), 0)::DECIMAL(18, 2) AS pending_amount
FROM bookings b LEFT JOIN rooms r USING (room_id) LEFT JOIN payments USING (booking_id)
WHERE booking_status <> 'cancelled' AND DATE '2025-12-31' BETWEEN check_in_date AND check_out_date
GROUP BY ALL
