"""Individual steps of the larger jobs, exposed for inspection in isolation."""
