"""Ingest extracts and landing files into bronze tables with minimal transformation."""
