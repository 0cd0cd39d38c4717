WITH
-- include active_stays
, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY check_in_date, booking_id) AS turn
    FROM stays
)
SELECT own.room_id, own.check_out_date, later.check_in_date AS next_check_in,
    date_diff('day', own.check_out_date, later.check_in_date) AS idle_days
FROM numbered own JOIN numbered later ON later.room_id = own.room_id AND later.turn = own.turn + 1
ORDER BY 4 DESC, own.booking_id
LIMIT 20
