WITH
-- include paid_bookings
, figures AS (
    SELECT guest_id, max(booking_date) AS last_booking_date,
        count(DISTINCT booking_id) AS paid_bookings, sum(amount)::DECIMAL(18, 2) AS total_spend
    FROM paid JOIN guests USING (guest_id)
    GROUP BY ALL
)
SELECT *,
    ntile(4) OVER (ORDER BY last_booking_date DESC, guest_id) AS recency_quartile,
    ntile(4) OVER (ORDER BY paid_bookings DESC, guest_id) AS frequency_quartile,
    ntile(4) OVER (ORDER BY total_spend DESC, guest_id) AS spend_quartile
FROM figures
