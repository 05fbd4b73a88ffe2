"""Pre-export validation and post-delivery audits."""
