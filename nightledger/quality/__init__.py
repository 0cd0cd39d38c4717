"""Data quality checks for CSV deliveries and stored tables."""
