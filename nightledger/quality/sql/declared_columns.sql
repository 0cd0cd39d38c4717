-- Common tables: the nine tables in load order, and one row for each of their columns.
-- The kind of a text column is its length limit.
declared_tables(load_step, table_name) AS (
    VALUES
        (1, 'hotels'),
        (2, 'guests'),
        (3, 'room_types'),
        (4, 'rooms'),
        (5, 'staff'),
        (6, 'seasonal_pricing'),
        (7, 'bookings'),
        (8, 'payments'),
        (9, 'reviews')
), declared(table_name, column_name, is_key, kind, required, fallback, parent) AS (
    VALUES
        ('hotels', 'hotel_id', true, 'bigint', true, NULL, NULL),
        ('hotels', 'name', false, '100', true, NULL, NULL),
        ('hotels', 'city', false, '50', true, NULL, NULL),
        ('hotels', 'state', false, '50', true, NULL, NULL),
        ('hotels', 'country', false, '50', true, 'USA', NULL),
        ('hotels', 'star_rating', false, 'smallint', false, NULL, NULL),
        ('hotels', 'total_rooms', false, 'int', true, '0', NULL),
        ('guests', 'guest_id', true, 'bigint', true, NULL, NULL),
        ('guests', 'full_name', false, '100', true, NULL, NULL),
        ('guests', 'email', false, '100', false, NULL, NULL),
        ('guests', 'phone', false, '20', false, NULL, NULL),
        ('guests', 'city', false, '50', false, NULL, NULL),
        ('guests', 'state', false, '50', false, NULL, NULL),
        ('guests', 'country', false, '50', false, 'USA', NULL),
        ('guests', 'signup_date', false, 'date', true, NULL, NULL),
        ('room_types', 'room_type_id', true, 'bigint', true, NULL, NULL),
        ('room_types', 'hotel_id', false, 'bigint', true, NULL, 'hotels'),
        ('room_types', 'type_name', false, '50', true, NULL, NULL),
        ('room_types', 'base_price', false, 'amount', true, NULL, NULL),
        ('room_types', 'max_occupancy', false, 'smallint', true, '2', NULL),
        ('rooms', 'room_id', true, 'bigint', true, NULL, NULL),
        ('rooms', 'hotel_id', false, 'bigint', true, NULL, 'hotels'),
        ('rooms', 'room_type_id', false, 'bigint', true, NULL, 'room_types'),
        ('rooms', 'room_number', false, '10', true, NULL, NULL),
        ('rooms', 'floor', false, 'smallint', false, NULL, NULL),
        ('rooms', 'status', false, '20', true, 'available', NULL),
        ('staff', 'staff_id', true, 'bigint', true, NULL, NULL),
        ('staff', 'hotel_id', false, 'bigint', true, NULL, 'hotels'),
        ('staff', 'name', false, '100', true, NULL, NULL),
        ('staff', 'role', false, '30', true, NULL, NULL),
        ('staff', 'hire_date', false, 'date', true, NULL, NULL),
        ('seasonal_pricing', 'pricing_id', true, 'bigint', true, NULL, NULL),
        ('seasonal_pricing', 'room_type_id', false, 'bigint', true, NULL, 'room_types'),
        ('seasonal_pricing', 'season_name', false, '30', true, NULL, NULL),
        ('seasonal_pricing', 'start_date', false, 'date', true, NULL, NULL),
        ('seasonal_pricing', 'end_date', false, 'date', true, NULL, NULL),
        ('seasonal_pricing', 'price_multiplier', false, 'factor', true, '1.00', NULL),
        ('bookings', 'booking_id', true, 'bigint', true, NULL, NULL),
        ('bookings', 'guest_id', false, 'bigint', true, NULL, 'guests'),
        ('bookings', 'hotel_id', false, 'bigint', true, NULL, 'hotels'),
        ('bookings', 'room_id', false, 'bigint', true, NULL, 'rooms'),
        ('bookings', 'booking_date', false, 'date', true, NULL, NULL),
        ('bookings', 'check_in_date', false, 'date', true, NULL, NULL),
        ('bookings', 'check_out_date', false, 'date', true, NULL, NULL),
        ('bookings', 'num_guests', false, 'smallint', true, '1', NULL),
        ('bookings', 'booking_status', false, '20', true, 'confirmed', NULL),
        ('payments', 'payment_id', true, 'bigint', true, NULL, NULL),
        ('payments', 'booking_id', false, 'bigint', true, NULL, 'bookings'),
        ('payments', 'payment_date', false, 'date', true, NULL, NULL),
        ('payments', 'amount', false, 'amount', true, NULL, NULL),
        ('payments', 'payment_method', false, '30', true, NULL, NULL),
        ('payments', 'payment_status', false, '20', true, 'paid', NULL),
        ('reviews', 'review_id', true, 'bigint', true, NULL, NULL),
        ('reviews', 'booking_id', false, 'bigint', true, NULL, 'bookings'),
        ('reviews', 'guest_id', false, 'bigint', true, NULL, 'guests'),
        ('reviews', 'rating', false, 'smallint', true, NULL, NULL),
        ('reviews', 'review_date', false, 'date', true, NULL, NULL),
        ('reviews', 'comment', false, '500', false, 'No comment provided', NULL)
)
