SELECT booking_id, own.hotel_id, guest_id, booking_status,
    date_trunc('month', check_in_date)::DATE AS check_in_month,
    check_out_date - check_in_date AS nights,
    name AS hotel_name, guests.country AS guest_country, type_name,
    (
        SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2) FROM payments
        WHERE payments.booking_id = own.booking_id AND payment_status = 'paid'
    ) AS paid_amount,
    (SELECT count(*) FROM reviews WHERE reviews.booking_id = own.booking_id) AS review_count,
    (
        SELECT last(rating ORDER BY review_date, review_id) FROM reviews
        WHERE reviews.booking_id = own.booking_id
    ) AS latest_rating
FROM bookings own
LEFT JOIN hotels USING (hotel_id)
LEFT JOIN guests USING (guest_id)
LEFT JOIN rooms USING (room_id)
LEFT JOIN room_types USING (room_type_id)
