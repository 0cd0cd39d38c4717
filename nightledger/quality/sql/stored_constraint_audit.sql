WITH
-- include declared_columns
, stored_cells AS (
    SELECT 'hotels' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM hotels)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'guests' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM guests)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'room_types' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM room_types)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rooms' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM rooms)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staff' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM staff)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'seasonal_pricing' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM seasonal_pricing)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bookings' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM bookings)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM payments)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'reviews' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM reviews)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), checks(table_name, column_name, rule_kind, kind) AS (
    SELECT table_name, column_name, unnest([
        if(required, 'required', NULL),
        if(try_cast(kind AS INTEGER) > 0, 'length', NULL),
        if(is_key OR column_name = 'email', 'unique', NULL),
        if(column_name IN ('star_rating', 'rating', 'base_price', 'amount', 'price_multiplier'), 'range', NULL),
        if(column_name IN ('status', 'role', 'booking_status', 'payment_method', 'payment_status'), 'domain', NULL)
    ]), kind
    FROM declared
)
SELECT table_name, column_name, rule_kind,
    if(rule_kind = 'unique', count(text) - count(DISTINCT text), count(stored_cells.column_name) FILTER (
        CASE WHEN rule_kind = 'required' THEN text IS NULL
            WHEN rule_kind = 'length' THEN length(text) > try_cast(kind AS INTEGER)
            WHEN rule_kind = 'domain' THEN NOT list_contains(
-- include allowed_words
                [column_name], text)
            WHEN kind = 'smallint' THEN try_cast(text AS DOUBLE) NOT BETWEEN 1 AND 5
            WHEN kind = 'amount' THEN try_cast(text AS DOUBLE) < 0
            ELSE try_cast(text AS DOUBLE) <= 0 END
    )) AS violations
FROM checks LEFT JOIN stored_cells USING (table_name, column_name)
WHERE rule_kind IS NOT NULL
GROUP BY table_name, column_name, rule_kind
UNION ALL
SELECT 'bookings', 'check_out_date', 'date_order', count(*) FROM bookings WHERE check_out_date <= check_in_date
UNION ALL
SELECT 'seasonal_pricing', 'end_date', 'date_order', count(*) FROM seasonal_pricing WHERE end_date < start_date
