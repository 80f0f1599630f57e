"""The fatalities report and other aggregates used by the dashboard."""
