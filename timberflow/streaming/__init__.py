"""Structured Streaming jobs over report batches as they land."""
