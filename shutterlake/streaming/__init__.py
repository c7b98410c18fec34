"""Structured Streaming jobs that keep tables and reports up to date. Late-arriving rows are never dropped."""
