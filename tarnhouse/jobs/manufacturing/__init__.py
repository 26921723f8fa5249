"""Plant output and capacity jobs."""
