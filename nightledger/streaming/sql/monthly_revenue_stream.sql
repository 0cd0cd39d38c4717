WITH
-- include paid_bookings
SELECT hotel_id, date_trunc('month', payment_date)::DATE AS revenue_month,
    count(*) AS payment_count, sum(amount)::DECIMAL(18, 2) AS revenue
FROM paid
GROUP BY ALL
