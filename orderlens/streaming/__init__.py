"""Structured Streaming jobs that incrementally update stored tables.

Every job accepts streaming DataFrames from any source, never drops late data, and resumes
from its checkpoint with exactly-once semantics.
"""
