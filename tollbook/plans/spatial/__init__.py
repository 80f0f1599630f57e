"""Spatial analysis of events: grid panels, map cells and proximity searches."""
