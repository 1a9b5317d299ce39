"""Models trained on the aggregated totals and the events."""
