WITH
-- include paid_bookings
, earners AS (
    SELECT hotel_id, state, name, sum(amount)::DECIMAL(18, 2) AS revenue
    FROM paid JOIN hotels USING (hotel_id)
    GROUP BY ALL
)
SELECT state, name, revenue,
    1 + (
        SELECT count(*) FROM earners rival
        WHERE rival.state = own.state AND rival.revenue > own.revenue
    ) AS state_rank
FROM earners own
ORDER BY 1, 4, 2
