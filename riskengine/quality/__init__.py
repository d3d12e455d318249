"""Data quality checks for stored tables, and monitoring of their upstream feed deliveries."""
