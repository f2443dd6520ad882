"""Structured Streaming jobs over point streams and the landing logs."""
