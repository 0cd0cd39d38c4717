-- include active_stays
-- Common table: one row per night of such a booking.
, stay_nights AS (
    SELECT *, check_in_date + unnest(range(nights))::INTEGER AS night FROM stays WHERE nights > 0
)
