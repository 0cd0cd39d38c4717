SELECT hotel_id, changed_at::DATE AS activity_date, count(*) AS change_count,
    count(*) FILTER (op = 'INSERT') AS new_bookings,
    count(*) FILTER (op = 'UPDATE' AND new_status = 'cancelled' AND old_status != 'cancelled') AS cancellations,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_changes
FROM (SELECT DISTINCT * FROM booking_changes)
GROUP BY ALL
