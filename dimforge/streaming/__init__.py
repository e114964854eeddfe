"""Structured Streaming jobs that keep star tables current as rentals arrive."""
