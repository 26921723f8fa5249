"""Point-of-sale (POS) jobs for distributor-reported sales to end users."""
