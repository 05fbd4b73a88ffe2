"""Pipelines that run jobs sequentially over their persisted tables."""
