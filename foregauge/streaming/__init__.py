"""Structured Streaming: file sources, and micro-batch sinks that keep their state in tables."""
