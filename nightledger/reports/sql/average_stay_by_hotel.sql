WITH
-- include active_stays
SELECT hotel_id, name,
    round((1000 * sum(nights) // nullif(count(*), 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS avg_nights_stayed
FROM stays JOIN hotels USING (hotel_id)
GROUP BY ALL
ORDER BY 3 DESC, 1
