"""Structured Streaming jobs over the chart feed as it arrives."""
