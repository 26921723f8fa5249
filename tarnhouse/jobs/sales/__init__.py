"""Reports for sales and customer service."""
