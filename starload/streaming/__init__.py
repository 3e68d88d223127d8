"""Streaming versions of the loads, and real-time payment metrics.

Rows can arrive months late, so jobs keep their state in tables instead of Spark's state store,
where it could never be evicted. Every step of a micro-batch is idempotent, which gives
exactly-once results across restarts and executor loss.
"""
