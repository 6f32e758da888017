"""Structured Streaming jobs that incrementally update output tables as raw rows arrive.

Responses can arrive months late and must not be dropped. These jobs therefore set no watermark,
keep their state on disk in RocksDB, and produce the same table regardless of batch boundaries.
"""
