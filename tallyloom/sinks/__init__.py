"""Writers for Parquet directories, catalog tables and SQL warehouses."""
