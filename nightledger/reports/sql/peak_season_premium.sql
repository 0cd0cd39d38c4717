WITH
-- include paid_bookings
, pairs AS (
    SELECT type_name, (100 * amount)::HUGEINT AS paid_cents,
        (100 * base_price)::HUGEINT * date_diff('day', check_in_date, check_out_date) AS base_cents
    FROM paid
    JOIN rooms USING (room_id)
    JOIN room_types USING (room_type_id)
    JOIN seasonal_pricing USING (room_type_id)
    WHERE season_name = 'Peak' AND start_date <= check_in_date AND check_in_date <= end_date
)
SELECT type_name, count(*) AS peak_bookings_count,
    round((1000 * sum(paid_cents) // (100 * count(*)))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS avg_actual_paid,
    round((1000 * sum(base_cents) // (100 * count(*)))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS avg_base_price_revenue,
    round((1000 * sum(paid_cents - base_cents) // (100 * count(*)))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS avg_peak_premium
FROM pairs
GROUP BY ALL
ORDER BY 5 DESC, 1
