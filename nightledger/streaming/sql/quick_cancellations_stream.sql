SELECT DISTINCT booking_id, made.seq AS insert_seq, undone.seq AS cancel_seq, made.guest_id,
    made.hotel_id, date_sub('second', made.changed_at, undone.changed_at) AS seconds_held
FROM booking_changes made JOIN booking_changes undone USING (booking_id)
WHERE made.op = 'INSERT' AND made.new_status = 'confirmed'
    AND undone.op = 'UPDATE' AND undone.new_status = 'cancelled' AND undone.old_status != 'cancelled'
    AND made.seq < undone.seq
    AND undone.changed_at BETWEEN made.changed_at AND made.changed_at + INTERVAL 24 HOUR
