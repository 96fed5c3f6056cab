"""Structured Streaming jobs over the event log, ticks and dataset writes."""
