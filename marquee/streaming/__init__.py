"""Structured Streaming jobs that incrementally update tables from the live feeds.

Results are independent of micro-batch boundaries, late-arriving data and restarts.
"""
