"""Readers, landing-zone consolidation and sinks."""
