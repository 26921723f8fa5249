"""Warehouse inventory jobs."""
