-- Common table: every paid payment beside its booking.
paid AS (
    SELECT * FROM payments JOIN bookings USING (booking_id) WHERE payment_status = 'paid'
)
