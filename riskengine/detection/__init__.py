"""Anomaly detection: an isolation forest and compliance rules, applied independently to each row."""
