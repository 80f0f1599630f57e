"""Time series analysis of events: panels, rolling totals, episodes and sequences."""
