WITH
-- include active_stays
SELECT hotel_id, date_trunc('month', check_in_date)::DATE AS arrival_month, count(*) AS arrivals
FROM stays JOIN hotels USING (hotel_id)
GROUP BY ALL
