"""Retry-safe, append-only writers that never modify existing data."""
