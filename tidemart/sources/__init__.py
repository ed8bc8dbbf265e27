"""Scans, sinks and table writes."""
