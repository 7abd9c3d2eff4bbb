"""Structured Streaming jobs over position reports, weather responses and report rows."""
