"""Sales orders, invoices and shipments as conformed silver facts."""
