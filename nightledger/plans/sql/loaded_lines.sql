-- include judged_lines
-- Common tables: per table, the lines whose parents are loaded and those that are loaded.
, linked_hotels AS (
    SELECT *, try_cast(texts['hotel_id'] AS BIGINT) AS key_value FROM judged
    WHERE table_name = 'hotels' AND fault IS NULL
), loaded_hotels AS (
    FROM linked_hotels QUALIFY line_id = min(line_id) OVER (PARTITION BY key_value)
), linked_guests AS (
    SELECT *, try_cast(texts['guest_id'] AS BIGINT) AS key_value FROM judged
    WHERE table_name = 'guests' AND fault IS NULL
), keyed_guests AS (
    FROM linked_guests QUALIFY line_id = min(line_id) OVER (PARTITION BY key_value)
), loaded_guests AS (
    FROM keyed_guests
    QUALIFY texts['email'] IS NULL OR line_id = min(line_id) OVER (PARTITION BY texts['email'])
), linked_room_types AS (
    SELECT *, try_cast(texts['room_type_id'] AS BIGINT) AS key_value FROM judged
    WHERE table_name = 'room_types' AND fault IS NULL
        AND try_cast(texts['hotel_id'] AS BIGINT) IN (SELECT key_value FROM loaded_hotels)
), loaded_room_types AS (
    FROM linked_room_types QUALIFY line_id = min(line_id) OVER (PARTITION BY key_value)
), linked_rooms AS (
    SELECT *, try_cast(texts['room_id'] AS BIGINT) AS key_value FROM judged
    WHERE table_name = 'rooms' AND fault IS NULL
        AND try_cast(texts['hotel_id'] AS BIGINT) IN (SELECT key_value FROM loaded_hotels)
        AND try_cast(texts['room_type_id'] AS BIGINT) IN (SELECT key_value FROM loaded_room_types)
), loaded_rooms AS (
    FROM linked_rooms QUALIFY line_id = min(line_id) OVER (PARTITION BY key_value)
), linked_staff AS (
    SELECT *, try_cast(texts['staff_id'] AS BIGINT) AS key_value FROM judged
    WHERE table_name = 'staff' AND fault IS NULL
        AND try_cast(texts['hotel_id'] AS BIGINT) IN (SELECT key_value FROM loaded_hotels)
), loaded_staff AS (
    FROM linked_staff QUALIFY line_id = min(line_id) OVER (PARTITION BY key_value)
), linked_seasonal_pricing AS (
    SELECT *, try_cast(texts['pricing_id'] AS BIGINT) AS key_value FROM judged
    WHERE table_name = 'seasonal_pricing' AND fault IS NULL
        AND try_cast(texts['room_type_id'] AS BIGINT) IN (SELECT key_value FROM loaded_room_types)
), loaded_seasonal_pricing AS (
    FROM linked_seasonal_pricing QUALIFY line_id = min(line_id) OVER (PARTITION BY key_value)
), linked_bookings AS (
    SELECT *, try_cast(texts['booking_id'] AS BIGINT) AS key_value FROM judged
    WHERE table_name = 'bookings' AND fault IS NULL
        AND try_cast(texts['guest_id'] AS BIGINT) IN (SELECT key_value FROM loaded_guests)
        AND try_cast(texts['hotel_id'] AS BIGINT) IN (SELECT key_value FROM loaded_hotels)
        AND try_cast(texts['room_id'] AS BIGINT) IN (SELECT key_value FROM loaded_rooms)
), loaded_bookings AS (
    FROM linked_bookings QUALIFY line_id = min(line_id) OVER (PARTITION BY key_value)
), linked_payments AS (
    SELECT *, try_cast(texts['payment_id'] AS BIGINT) AS key_value FROM judged
    WHERE table_name = 'payments' AND fault IS NULL
        AND try_cast(texts['booking_id'] AS BIGINT) IN (SELECT key_value FROM loaded_bookings)
), loaded_payments AS (
    FROM linked_payments QUALIFY line_id = min(line_id) OVER (PARTITION BY key_value)
), linked_reviews AS (
    SELECT *, try_cast(texts['review_id'] AS BIGINT) AS key_value FROM judged
    WHERE table_name = 'reviews' AND fault IS NULL
        AND try_cast(texts['booking_id'] AS BIGINT) IN (SELECT key_value FROM loaded_bookings)
        AND try_cast(texts['guest_id'] AS BIGINT) IN (SELECT key_value FROM loaded_guests)
), loaded_reviews AS (
    FROM linked_reviews QUALIFY line_id = min(line_id) OVER (PARTITION BY key_value)
), outcomes AS (
    SELECT line_id, table_name,
        CASE WHEN fault IS NOT NULL THEN fault
            WHEN line_id NOT IN (
                SELECT line_id FROM linked_hotels
                UNION ALL SELECT line_id FROM linked_guests
                UNION ALL SELECT line_id FROM linked_room_types
                UNION ALL SELECT line_id FROM linked_rooms
                UNION ALL SELECT line_id FROM linked_staff
                UNION ALL SELECT line_id FROM linked_seasonal_pricing
                UNION ALL SELECT line_id FROM linked_bookings
                UNION ALL SELECT line_id FROM linked_payments
                UNION ALL SELECT line_id FROM linked_reviews
            ) THEN 'orphan'
            WHEN line_id IN (
                SELECT line_id FROM loaded_hotels
                UNION ALL SELECT line_id FROM loaded_guests
                UNION ALL SELECT line_id FROM loaded_room_types
                UNION ALL SELECT line_id FROM loaded_rooms
                UNION ALL SELECT line_id FROM loaded_staff
                UNION ALL SELECT line_id FROM loaded_seasonal_pricing
                UNION ALL SELECT line_id FROM loaded_bookings
                UNION ALL SELECT line_id FROM loaded_payments
                UNION ALL SELECT line_id FROM loaded_reviews
            ) THEN NULL
            WHEN line_id IN (SELECT line_id FROM keyed_guests) THEN 'duplicate_email'
            ELSE 'duplicate_key' END AS reason
    FROM judged
)
