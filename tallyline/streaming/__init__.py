"""Structured Streaming jobs. Each writes its results to a store and resumes exactly where it stopped."""
