WITH
-- include active_stays
SELECT ['hotel', 'state', 'all'][1 + bit_count(grouping(state, hotel_id))] AS geo_level,
    state, hotel_id, count(*) AS total_bookings, count(DISTINCT guest_id) AS guests
FROM stays JOIN hotels USING (hotel_id)
GROUP BY ROLLUP (state, hotel_id)
HAVING count(*) > 0
