"""Structured Streaming versions of the loads and running reports."""
