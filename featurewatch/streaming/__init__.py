"""Structured Streaming jobs that keep monitoring results current as feature rows arrive."""
