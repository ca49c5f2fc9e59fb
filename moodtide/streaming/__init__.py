"""Structured Streaming jobs. Each can be stopped at any time and restarted without data loss or duplicates."""
