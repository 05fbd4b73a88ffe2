"""Reconciliation of delivered feeds against the ledger."""
