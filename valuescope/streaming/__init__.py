"""Structured Streaming jobs that keep the price history and the wide table current."""
