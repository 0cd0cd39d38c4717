WITH
-- include paid_bookings
SELECT guest_id, full_name, country, sum(amount)::DECIMAL(18, 2) AS total_spend,
    dense_rank() OVER (PARTITION BY country ORDER BY sum(amount) DESC) AS spend_rank
FROM paid JOIN guests USING (guest_id)
GROUP BY guest_id, full_name, country
QUALIFY spend_rank <= 5
ORDER BY 3 NULLS LAST, 5, 1
