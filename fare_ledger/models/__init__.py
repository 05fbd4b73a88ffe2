"""Models that support manual review of the ledger.

Features are bucketed into bands, so training rows are first aggregated by band combination and the
models are fitted with the counts as weights. Every row contributes, but training iterates over a
table whose size is independent of the ledger's.
"""
