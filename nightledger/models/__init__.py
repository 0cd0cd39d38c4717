"""Prediction and clustering models trained on the booking history."""
