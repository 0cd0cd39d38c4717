WITH
-- include stay_nights
, per_night AS (
    SELECT hotel_id, total_rooms::BIGINT * day(last_day(night)) AS capacity, night,
        count(DISTINCT room_id) AS taken
    FROM stay_nights JOIN hotels USING (hotel_id)
    GROUP BY ALL
)
SELECT hotel_id, date_trunc('month', night)::DATE AS stay_month, sum(taken)::BIGINT AS room_nights,
    round((100000 * sum(taken) // nullif(max(capacity), 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS occupancy_rate_pct,
    max(taken) AS peak_rooms, first(night ORDER BY taken DESC, night) AS peak_night
FROM per_night
GROUP BY ALL
