WITH
-- include judged_lines
SELECT texts['booking_id']::BIGINT AS booking_id, texts['guest_id']::BIGINT AS guest_id,
    texts['hotel_id']::BIGINT AS hotel_id, texts['room_id']::BIGINT AS room_id,
    texts['booking_date']::DATE AS booking_date, texts['check_in_date']::DATE AS check_in_date,
    texts['check_out_date']::DATE AS check_out_date, texts['num_guests']::SMALLINT AS num_guests,
    texts['booking_status'] AS booking_status, line_id
FROM judged
WHERE table_name = 'bookings' AND fault IS NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY booking_id)
