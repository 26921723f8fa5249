"""Help desk tickets and after-sales cases."""
