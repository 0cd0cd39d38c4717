SELECT 'room_in_other_hotel' AS rule_name, booking_id AS record_id
FROM bookings JOIN rooms USING (room_id) WHERE rooms.hotel_id != bookings.hotel_id
UNION ALL
SELECT 'booked_after_check_in', booking_id FROM bookings WHERE booking_date > check_in_date
UNION ALL
SELECT 'cancelled_but_paid', payment_id
FROM payments JOIN bookings USING (booking_id)
WHERE payment_status = 'paid' AND booking_status = 'cancelled'
UNION ALL
SELECT 'review_not_completed', review_id
FROM reviews JOIN bookings USING (booking_id) WHERE booking_status != 'completed'
UNION ALL
SELECT 'review_before_check_out', review_id
FROM reviews JOIN bookings USING (booking_id) WHERE review_date < check_out_date
UNION ALL
SELECT 'review_by_other_guest', review_id
FROM reviews JOIN bookings USING (booking_id) WHERE reviews.guest_id != bookings.guest_id
UNION ALL
SELECT 'room_count_mismatch', hotel_id
FROM hotels WHERE total_rooms != (SELECT count(*) FROM rooms WHERE rooms.hotel_id = hotels.hotel_id)
