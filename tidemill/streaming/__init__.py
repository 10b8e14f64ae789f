"""Structured Streaming utilities: exactly-once and date-partitioned sinks, topics, deduplication."""
