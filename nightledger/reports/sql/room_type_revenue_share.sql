WITH
-- include paid_bookings
, per_type AS (
    SELECT hotels.hotel_id, name AS hotel_name, type_name, sum(amount)::DECIMAL(18, 2) AS revenue
    FROM (SELECT room_id, amount FROM paid)
    JOIN rooms USING (room_id)
    JOIN hotels USING (hotel_id)
    JOIN room_types USING (room_type_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (whole),
    round((100000 * (100 * revenue)::HUGEINT // nullif((100 * whole)::HUGEINT, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS share_pct
FROM (SELECT *, sum(revenue) OVER (PARTITION BY hotel_id) AS whole FROM per_type)
