WITH
-- include paid_bookings
, months AS (
    SELECT hotel_id, date_trunc('month', payment_date)::DATE AS revenue_month,
        (100 * sum(amount))::HUGEINT AS cents
    FROM paid
    GROUP BY ALL
), calendar AS (
    SELECT hotel_id,
        unnest(generate_series(min(revenue_month), max(revenue_month), INTERVAL 1 MONTH))::DATE AS revenue_month
    FROM months
    GROUP BY hotel_id
), filled AS (
    SELECT hotel_id, revenue_month, coalesce(cents, 0) AS own,
        lag(cents, 1) OVER timeline AS month_ago, lag(cents, 12) OVER timeline AS year_ago
    FROM calendar LEFT JOIN months USING (hotel_id, revenue_month)
    WINDOW timeline AS (PARTITION BY hotel_id ORDER BY revenue_month)
)
SELECT hotel_id, revenue_month, (own::BIGINT * 0.01)::DECIMAL(18, 2) AS revenue,
    round((100000 * (own - month_ago) // nullif(month_ago, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS mom_growth_pct,
    round((100000 * (own - year_ago) // nullif(year_ago, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS yoy_growth_pct
FROM filled
