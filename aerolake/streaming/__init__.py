"""Structured Streaming jobs over document files arriving in a folder."""
