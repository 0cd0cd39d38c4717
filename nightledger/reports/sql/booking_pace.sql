WITH
-- include active_stays
, pace AS (
    SELECT hotel_id, date_trunc('month', check_in_date)::DATE AS arrival_month, days_before,
        count_if(greatest(check_in_date - booking_date, 0) >= days_before)::BIGINT AS booked_so_far
    FROM (SELECT *, unnest([60, 30, 14, 7, 0])::BIGINT AS days_before FROM stays)
    GROUP BY ALL
)
SELECT own.*, earlier.booked_so_far AS booked_last_year
FROM pace own
LEFT JOIN pace earlier
    ON earlier.hotel_id = own.hotel_id AND earlier.days_before = own.days_before
    AND earlier.arrival_month + INTERVAL 12 MONTH = own.arrival_month
