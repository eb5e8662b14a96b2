"""Structured Streaming jobs. Each reads Parquet files from an inbox directory and updates tables incrementally.

No job uses an event-time watermark: late reviews are always processed, and deduplication keys never expire.
Output is independent of batch boundaries, arrival order and restarts.
"""
