"""Usage analytics for rides, wallets and cardholders."""
