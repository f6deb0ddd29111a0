"""Structured Streaming jobs: closed-bucket counts, running totals, registries and the online forecast."""
