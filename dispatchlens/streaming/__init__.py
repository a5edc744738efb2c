"""Structured Streaming jobs over the call topic and the landing folder."""
