SELECT guest_id, full_name, booking_id, check_out_date
FROM bookings JOIN guests USING (guest_id) ANTI JOIN reviews USING (booking_id)
WHERE booking_status = 'completed'
ORDER BY 4 DESC, 3
LIMIT 50
