"""Structured Streaming jobs that incrementally update lakes, totals and alerts."""
