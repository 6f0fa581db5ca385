"""Structured Streaming versions of the counting jobs, restartable from their checkpoints."""
