"""Streaming jobs, run over all currently available data."""
