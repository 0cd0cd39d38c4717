WITH merged AS (
-- include merge_booking_changes
)
SELECT hotel_id, count(*) AS total_bookings,
    count_if(booking_status = 'cancelled')::BIGINT AS cancelled_bookings,
    round((100000 * cancelled_bookings // nullif(total_bookings, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS cancellation_rate_pct
FROM merged
GROUP BY hotel_id
