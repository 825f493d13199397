"""Restartable Structured Streaming jobs. Each stores its checkpoint and tables under a single directory."""
