"""Querying, loading and correcting the ledger."""
