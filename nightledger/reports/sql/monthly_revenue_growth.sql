WITH
-- include paid_bookings
, months AS (
    SELECT hotel_id, date_trunc('month', payment_date)::DATE AS revenue_month,
        sum(amount)::DECIMAL(18, 2) AS revenue
    FROM paid
    GROUP BY ALL
)
SELECT own.*, earlier.revenue AS prev_month_revenue,
    round((100000 * (100 * (own.revenue - earlier.revenue))::HUGEINT // nullif((100 * earlier.revenue)::HUGEINT, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS mom_growth_pct
FROM months own
ASOF LEFT JOIN months earlier
    ON own.hotel_id = earlier.hotel_id AND own.revenue_month > earlier.revenue_month
ORDER BY 1, 2
