"""Incremental versions of the grid, case, scoring and metric jobs (Structured Streaming)."""
