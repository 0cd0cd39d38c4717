WITH
-- include stay_nights
, calls AS (
    SELECT DISTINCT request_seq, hotel_id, check_in, check_out, num_guests
    FROM booking_requests
    WHERE call_type = 'book' AND hotel_id IS NOT NULL AND num_guests IS NOT NULL AND check_in < check_out
), free AS (
    SELECT request_seq, room_id, base_price
    FROM calls
    JOIN rooms USING (hotel_id)
    JOIN room_types USING (room_type_id)
    ANTI JOIN stay_nights taken ON taken.room_id = rooms.room_id AND night >= check_in AND night < check_out
    WHERE max_occupancy >= num_guests
)
SELECT request_seq, count(room_id) AS free_rooms,
    first(room_id ORDER BY base_price, room_id) AS best_room_id, min(base_price) AS best_base_price
FROM calls LEFT JOIN free USING (request_seq)
GROUP BY ALL
