"""Structured Streaming jobs over arriving ratings and uploaded CSV records."""
