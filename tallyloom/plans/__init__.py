"""Batch jobs that read sources and write tables."""
