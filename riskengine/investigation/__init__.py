"""Investigation datasets for suspicious accounts, computed in batch across all accounts."""
