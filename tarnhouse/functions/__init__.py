"""Column expressions. All except those in ``custom`` use only Spark built-in functions."""
