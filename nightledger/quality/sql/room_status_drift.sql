WITH
-- include stay_nights
SELECT room_id, rooms.hotel_id, status AS stored_status,
    CASE WHEN count(night) > 0 THEN 'occupied'
        WHEN status = 'maintenance' THEN status ELSE 'available' END AS calendar_status,
    count(night) AS active_stays
FROM rooms LEFT JOIN (FROM stay_nights WHERE night = DATE '2025-12-31') USING (room_id)
GROUP BY room_id, rooms.hotel_id, status
HAVING stored_status != calendar_status
