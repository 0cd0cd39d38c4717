WITH
-- include paid_bookings
SELECT hotel_id, name,
    sum(if(year(payment_date) = 2024, amount, NULL))::DECIMAL(18, 2) AS revenue_2024,
    sum(if(year(payment_date) = 2025, amount, NULL))::DECIMAL(18, 2) AS revenue_2025,
    round((100000 * (100 * (revenue_2025 - revenue_2024))::HUGEINT // nullif((100 * revenue_2024)::HUGEINT, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS yoy_change_pct
FROM paid JOIN hotels USING (hotel_id)
GROUP BY hotel_id, name
HAVING revenue_2025 < revenue_2024
ORDER BY 5 NULLS LAST, 1
