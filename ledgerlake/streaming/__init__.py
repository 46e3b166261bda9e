"""Structured Streaming jobs over landed files, one file per micro-batch."""
