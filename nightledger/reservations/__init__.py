"""Reservation business rules: availability, admission, cancellation and room status."""
