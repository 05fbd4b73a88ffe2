"""Column expressions for ledger values, implemented using only built-in Spark functions."""
