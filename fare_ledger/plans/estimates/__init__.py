"""Sketches, sampling and machine learning models."""
