"""Models for event classification, violence forecasting and statistical analysis."""
