"""Metrics for the new-releases dashboard, all computed from the history table."""
