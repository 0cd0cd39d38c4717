MAP {
    'status': ['available', 'occupied', 'maintenance'],
    'role': ['manager', 'receptionist', 'housekeeping', 'concierge'],
    'booking_status': ['confirmed', 'cancelled', 'completed'],
    'payment_method': ['credit_card', 'debit_card', 'paypal', 'cash'],
    'payment_status': ['paid', 'pending', 'refunded']
}
