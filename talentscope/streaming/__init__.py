"""Structured Streaming jobs for score sheets, verdicts, labels and the feature table."""
