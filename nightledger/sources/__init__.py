"""Read and publish tables, feeds and CSV files."""
