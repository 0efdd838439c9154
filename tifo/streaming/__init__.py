"""Structured Streaming jobs that keep the cleaned tables and reports current."""
