SELECT booking_id, bookings.booking_status AS old_status, 'cancelled' AS booking_status,
    count(*) FILTER (payment_status = 'paid') AS payments_refunded,
    sum(if(payment_status = 'paid', amount, 0))::DECIMAL(18, 2) AS amount_refunded,
    count(*) FILTER (payment_status = 'pending') AS payments_pending
FROM bookings LEFT JOIN payments USING (booking_id)
WHERE booking_id IN (SELECT booking_id FROM booking_requests WHERE call_type = 'cancel')
GROUP BY 1, 2
