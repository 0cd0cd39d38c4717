WITH
-- include active_stays
SELECT booking_id, guest_id, row_number() OVER history AS stay_no,
    check_in_date - lag(check_out_date) OVER history AS days_since_last_stay,
    hotel_id = lag(hotel_id) OVER history AS same_hotel,
    (sum(nights) OVER history)::BIGINT AS nights_to_date
FROM stays
WINDOW history AS (PARTITION BY guest_id ORDER BY check_in_date, booking_id)
