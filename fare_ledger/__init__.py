"""Export, reconciliation and correction jobs for a transport-card ledger and its XML feeds."""

__version__ = "0.2.0"
