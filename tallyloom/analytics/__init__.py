"""Analytical queries over the published income table."""
