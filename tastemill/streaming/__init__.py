"""Structured Streaming jobs over the live rating feed and request queues."""
