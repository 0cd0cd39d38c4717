-- Each guest's favourite hotel of the history comes last among their rows from it.
WITH
-- include active_stays
SELECT guest_id, hotel_id, year(check_in_date) < 2025 AS is_history
FROM stays JOIN guests USING (guest_id) JOIN hotels USING (hotel_id)
GROUP BY ALL
ORDER BY count(*), max(check_in_date), hotel_id
