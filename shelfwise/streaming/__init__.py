"""Structured Streaming jobs that treat the landing zone as a file stream."""
