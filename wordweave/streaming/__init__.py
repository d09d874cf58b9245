"""Structured Streaming jobs that keep the index and its counts current as files land."""
