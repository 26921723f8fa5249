"""Tarnhouse: build, validate and report on a layered lakehouse with PySpark."""

__version__ = "0.1.0"
