"""Batch jobs that modify a store. Each job is idempotent and commits all of its tables atomically."""
