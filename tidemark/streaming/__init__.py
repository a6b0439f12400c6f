"""Structured Streaming jobs: the checkpointed profile store, windowed message
counts and stateful metric evaluation across micro-batches."""
