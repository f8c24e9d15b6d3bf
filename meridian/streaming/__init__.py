"""Structured Streaming jobs over the proxy log as it arrives."""
