"""Table maintenance, import and export jobs."""
