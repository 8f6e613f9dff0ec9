"""Structured Streaming jobs that keep replicas and status tables current."""
