"""Structured Streaming jobs: file-stream sources, idempotent per-batch sinks, and the order and employee streams."""
