"""Readers, cleaners and sinks of the landed tables."""
