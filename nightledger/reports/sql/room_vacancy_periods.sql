WITH
-- include stay_nights
SELECT room_id, night + 1 AS vacant_from,
    lead(night) OVER (PARTITION BY room_id ORDER BY night) AS next_check_in,
    next_check_in - vacant_from AS idle_days
FROM (SELECT DISTINCT room_id, night FROM stay_nights)
QUALIFY idle_days > 0
