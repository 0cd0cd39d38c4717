WITH
-- include paid_bookings
, named AS (SELECT booking_id FROM booking_requests WHERE call_type = 'cancel')
SELECT hotel_id, date_trunc('month', payment_date)::DATE AS revenue_month,
    sum(amount)::DECIMAL(18, 2) AS revenue_before,
    sum(if(booking_id IN (FROM named), amount, 0))::DECIMAL(18, 2) AS amount_refunded,
    (revenue_before - amount_refunded)::DECIMAL(18, 2) AS revenue
FROM paid
GROUP BY hotel_id, revenue_month
