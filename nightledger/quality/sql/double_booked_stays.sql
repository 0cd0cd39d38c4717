WITH
-- include stay_nights
SELECT room_id, one.booking_id AS first_booking_id, other.booking_id AS second_booking_id,
    min(night) AS overlap_from, count(*) AS overlap_nights
FROM stay_nights one JOIN stay_nights other USING (room_id, night)
WHERE one.booking_id < other.booking_id
GROUP BY ALL
