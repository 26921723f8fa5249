"""Parquet tables and the Spark jobs that load, alter and maintain them."""
