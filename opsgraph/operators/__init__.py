"""Whole-table operators: cleaning, reports, analytics, data quality and the property graph."""
