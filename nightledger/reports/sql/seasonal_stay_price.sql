WITH
-- include stay_nights
, priced AS (
    SELECT booking_id, night, base_price, max(price_multiplier) AS multiplier
    FROM stay_nights
    JOIN rooms USING (room_id)
    JOIN room_types USING (room_type_id)
    LEFT JOIN seasonal_pricing season
        ON season.room_type_id = rooms.room_type_id AND night BETWEEN start_date AND end_date
    GROUP BY ALL
), takings AS (
    SELECT booking_id, sum(amount) AS taken FROM payments WHERE payment_status = 'paid' GROUP BY ALL
)
SELECT booking_id, count(*) AS nights, count(multiplier) AS season_nights,
    sum(base_price)::DECIMAL(18, 2) AS base_amount,
    round(sum(base_price * coalesce(multiplier, 1)), 2)::DECIMAL(18, 2) AS seasonal_amount,
    coalesce(max(taken), 0)::DECIMAL(18, 2) AS paid_amount
FROM priced LEFT JOIN takings USING (booking_id)
GROUP BY ALL
