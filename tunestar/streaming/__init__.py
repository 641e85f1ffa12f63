"""Structured Streaming jobs over a folder of arriving activity log files."""
