"""Reservation analytics, data loading and booking operations on Apache Spark."""

__version__ = "0.1.0"
