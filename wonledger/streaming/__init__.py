"""Structured Streaming jobs: capture intake, classification and daily totals."""
