"""Streaming tables that are updated incrementally as deliveries arrive.

Rows can arrive weeks late and be corrected even later, so no watermark would be safe. State is
therefore stored in partitioned tables, and every micro-batch is an idempotent upsert.
"""
