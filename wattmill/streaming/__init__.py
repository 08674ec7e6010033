"""Streaming jobs that update stored tables incrementally.

Readings can arrive weeks late and must still be processed, so no job uses a watermark. Spark's state
store is used for inherently small state: one row per meter or plant-day. Jobs that need individual
readings persist them to a date-partitioned Parquet table, and each batch reads only the affected
partitions. Results are updated by appending, so a late record only recomputes rows for its own meter.
"""
