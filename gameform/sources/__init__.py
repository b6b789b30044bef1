"""Readers of the raw inputs, sinks and catalog tables."""
