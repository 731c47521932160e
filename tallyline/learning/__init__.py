"""Models trained on historical billing data."""
