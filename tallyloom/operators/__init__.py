"""Reusable DataFrame transformations for loads, data quality checks and analyses."""
