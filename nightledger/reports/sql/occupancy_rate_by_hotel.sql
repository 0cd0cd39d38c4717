WITH
-- include active_stays
SELECT hotel_id, name, total_rooms::BIGINT AS total_rooms,
    sum(nights)::BIGINT AS total_room_nights_booked,
    round((100000 * sum(nights) // nullif(365::BIGINT * total_rooms, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS occupancy_rate_pct
FROM stays JOIN hotels USING (hotel_id)
WHERE year(check_in_date) = 2025
GROUP BY hotel_id, name, total_rooms
ORDER BY 5 DESC NULLS FIRST, 1
