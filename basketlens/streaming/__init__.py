"""Structured Streaming jobs: arriving invoice batches, and arriving scoring requests."""
