"""Structured Streaming jobs: the consumer, the continuous producer and table writers."""
