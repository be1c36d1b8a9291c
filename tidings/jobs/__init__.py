"""Batch jobs that publish, validate, compact and merge data. All are safe to rerun."""
