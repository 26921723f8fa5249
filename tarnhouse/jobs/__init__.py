"""Lakehouse jobs, one package per business domain.

A job is a function that takes ``(spark, input_dir)``, reads raw tables, writes its outputs and returns the main
one. Jobs that write tables also take ``output_dir``, the target warehouse; if it is omitted, they create a new
one in the shared folder. The underlying transformations are plain DataFrame functions.

A ``.sql`` file named after a job defines its expected result in DuckDB SQL, and the tests compare the two.
"""

from collections.abc import Callable
from datetime import date

# The default business date for jobs. It is never read from the system clock,
# so runs are reproducible.
DEFAULT_RUN_DATE = date(2024, 6, 12)


def job(function: Callable) -> Callable:
    """Mark a function as a job so the CLI exposes it as a subcommand."""
    function.is_job = True
    return function
