"""Readers for raw tables, landing files and databases, and writers for file and database exports."""
