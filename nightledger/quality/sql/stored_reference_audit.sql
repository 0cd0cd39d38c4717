WITH
-- include declared_columns
, checked(table_name, column_name, id, found) AS (
    SELECT 'room_types', 'hotel_id', hotel_id, hotel_id IN (SELECT hotel_id FROM hotels) FROM room_types
    UNION ALL
    SELECT 'rooms', 'hotel_id', hotel_id, hotel_id IN (SELECT hotel_id FROM hotels) FROM rooms
    UNION ALL
    SELECT 'rooms', 'room_type_id', room_type_id, room_type_id IN (SELECT room_type_id FROM room_types) FROM rooms
    UNION ALL
    SELECT 'staff', 'hotel_id', hotel_id, hotel_id IN (SELECT hotel_id FROM hotels) FROM staff
    UNION ALL
    SELECT 'seasonal_pricing', 'room_type_id', room_type_id, room_type_id IN (SELECT room_type_id FROM room_types) FROM seasonal_pricing
    UNION ALL
    SELECT 'bookings', 'guest_id', guest_id, guest_id IN (SELECT guest_id FROM guests) FROM bookings
    UNION ALL
    SELECT 'bookings', 'hotel_id', hotel_id, hotel_id IN (SELECT hotel_id FROM hotels) FROM bookings
    UNION ALL
    SELECT 'bookings', 'room_id', room_id, room_id IN (SELECT room_id FROM rooms) FROM bookings
    UNION ALL
    SELECT 'payments', 'booking_id', booking_id, booking_id IN (SELECT booking_id FROM bookings) FROM payments
    UNION ALL
    SELECT 'reviews', 'booking_id', booking_id, booking_id IN (SELECT booking_id FROM bookings) FROM reviews
    UNION ALL
    SELECT 'reviews', 'guest_id', guest_id, guest_id IN (SELECT guest_id FROM guests) FROM reviews
)
SELECT table_name, column_name, parent AS parent_table, count(id) AS rows_checked,
    count(id) FILTER (NOT found) AS orphan_rows, count(DISTINCT id) FILTER (NOT found) AS missing_ids
FROM declared LEFT JOIN checked USING (table_name, column_name)
WHERE parent IS NOT NULL
GROUP BY ALL
