"""Structured Streaming sources, stateful counts and sinks."""
