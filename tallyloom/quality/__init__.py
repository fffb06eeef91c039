"""Data quality checks for report files, their sheets and the published table."""
