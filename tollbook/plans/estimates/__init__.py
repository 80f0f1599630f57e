"""Sketches and samples for approximate queries with bounded error."""
