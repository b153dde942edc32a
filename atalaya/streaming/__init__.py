"""Structured Streaming: windowing, feeds into stored tables, and updates from late-arriving events."""
