"""Structured Streaming versions of the billing, hours and graph jobs."""
