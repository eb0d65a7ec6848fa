"""Structured Streaming jobs: checkpointed, restartable, append-only outputs."""
