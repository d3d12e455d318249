"""Orchestration: multi-step jobs that publish silver, rebuild gold and maintain the audit log."""
