"""Sinks and delivery: layered tables, views, exports and run logging."""
