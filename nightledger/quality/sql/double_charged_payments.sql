SELECT payment_id,
    min(payment_id) OVER (PARTITION BY booking_id, payment_date, amount, payment_method) AS original_payment_id,
    booking_id, payment_date, amount, payment_method
FROM payments
WHERE payment_status = 'paid' AND amount > 0
QUALIFY payment_id != original_payment_id
