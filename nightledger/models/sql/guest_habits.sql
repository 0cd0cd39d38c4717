WITH
-- include active_stays
, takings AS (
    SELECT booking_id, sum(amount) AS taken FROM payments WHERE payment_status = 'paid' GROUP BY ALL
)
SELECT guest_id, count(*) AS stay_count, coalesce(sum(taken), 0) AS total_spend,
    avg(nights) AS avg_nights, avg(check_in_date - booking_date) AS avg_lead_days
FROM stays JOIN guests USING (guest_id) LEFT JOIN takings USING (booking_id)
GROUP BY ALL
