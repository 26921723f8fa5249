"""Customer and vendor accounts: the conformed dimensions, their keys and contacts."""
