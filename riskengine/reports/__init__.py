"""Summary tables for dashboards and briefings, computed from the gold layer."""
