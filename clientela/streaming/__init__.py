"""Structured Streaming jobs that update tables incrementally as lines arrive.

Every job takes streams of lines and a lake, and returns the started query. Late data is never
dropped, and results are independent of batch boundaries, arrival order and restarts.
"""
