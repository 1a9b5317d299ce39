"""Column expressions for JSON values, timestamps and time buckets, S2 cells and archive paths."""
