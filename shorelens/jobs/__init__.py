"""Idempotent batch jobs that write tables."""
