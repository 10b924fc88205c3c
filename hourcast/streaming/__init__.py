"""Structured Streaming jobs that keep the clean tables current as raw rows land."""
