"""Structured Streaming jobs over the rating refresh feed."""
