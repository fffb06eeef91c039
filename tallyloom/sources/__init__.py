"""Readers for report directories, archives, workbooks and stored tables."""

from tallyloom.workers import register_pickle_by_value

register_pickle_by_value(__name__)
