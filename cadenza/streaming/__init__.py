"""Structured Streaming jobs over play reports and dump lines."""
