"""Restartable multi-step batch jobs that publish tables."""
