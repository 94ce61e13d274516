"""Streaming: running state, changelog sinks, restarts, timed flushes and user state."""
