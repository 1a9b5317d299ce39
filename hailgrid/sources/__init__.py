"""Readers for the feeds, the stored tables and the archive."""
