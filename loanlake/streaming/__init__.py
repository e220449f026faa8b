"""Structured Streaming forms of the loads: file streams with checkpointed progress."""
