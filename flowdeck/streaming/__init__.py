"""Structured Streaming jobs: per-batch counts, offset audits, running totals."""
