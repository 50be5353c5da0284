"""Structured Streaming jobs: sources over table folders, checkpointed runners and
replay-safe micro-batch publishing."""
