WITH
-- include paid_bookings
SELECT guest_id, full_name, sum(amount)::DECIMAL(18, 2) AS total_spend,
    ntile(4) OVER (ORDER BY sum(amount) DESC, guest_id) AS spend_quartile
FROM paid JOIN guests USING (guest_id)
GROUP BY guest_id, full_name
ORDER BY 3 DESC, 1
