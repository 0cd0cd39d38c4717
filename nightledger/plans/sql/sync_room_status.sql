WITH effects AS (
    SELECT room_id, seq,
        CASE WHEN op = 'INSERT' AND new_status = 'confirmed' THEN 'occupied'
            WHEN op = 'UPDATE' AND new_status = 'cancelled' AND old_status != 'cancelled'
                THEN 'available' END AS effect
    FROM booking_changes
    WHERE effect IS NOT NULL
)
SELECT room_id, coalesce(arg_max(effect, seq), any_value(rooms.status)) AS status, max(seq) AS last_seq
FROM rooms LEFT JOIN effects USING (room_id)
GROUP BY room_id
