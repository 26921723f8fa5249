"""Data quality checks and reconciliation reports for source system data."""
