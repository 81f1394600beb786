"""Structured Streaming over landed event files."""
