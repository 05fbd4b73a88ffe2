"""Parsing, validation and loading of the delivered feed archive."""
