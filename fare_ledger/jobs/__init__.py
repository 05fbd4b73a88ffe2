"""Batch jobs that write feeds or maintain stored tables. All are safe to rerun or restart."""
