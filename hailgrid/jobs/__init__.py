"""Batch jobs that write tables or archive directory trees."""
