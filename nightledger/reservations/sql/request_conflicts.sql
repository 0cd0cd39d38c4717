WITH
-- include active_stays
, calls AS (
    SELECT DISTINCT request_seq, room_id,
        CASE WHEN check_in <= check_out THEN check_in WHEN check_in > check_out THEN check_out END AS arrives,
        CASE WHEN check_in = check_out THEN check_in + 1 ELSE greatest(check_in, check_out) END AS leaves
    FROM booking_requests
    WHERE call_type = 'book'
)
SELECT request_seq, calls.room_id, count(booking_id) AS conflict_count,
    min(booking_id) AS first_conflict_id
FROM calls
LEFT JOIN stays ON stays.room_id = calls.room_id AND check_in_date < leaves AND check_out_date > arrives
GROUP BY ALL
