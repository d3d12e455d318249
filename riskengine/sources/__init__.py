"""Data sources and storage: raw feeds, dated folders, tables and scratch storage."""
